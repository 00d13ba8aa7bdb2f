SELECT id, dt, observed_at FROM observations LEFT JOIN times USING (dt)
