SELECT if(observed_at < TIMESTAMP '2024-04-06', 'archive', 'live') AS area,
    observed_at::DATE AS obs_date, count(*) AS n_rows, count(DISTINCT id) AS n_stations,
    min(observed_at) AS first_dt, max(observed_at) AS last_dt
FROM observations LEFT JOIN times USING (dt)
GROUP BY ALL
