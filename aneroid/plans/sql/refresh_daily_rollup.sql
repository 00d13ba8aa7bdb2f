WITH merged AS (
    SELECT id, dt, temp_celsius FROM last_writes
    UNION ALL
    SELECT id, dt, temp_celsius FROM observations ANTI JOIN last_writes USING (id, dt)
),
days AS (
    SELECT id, observed_at::DATE AS obs_date, count(*) AS n_readings,
        min(temp_celsius::DOUBLE) AS min_celsius, max(temp_celsius::DOUBLE) AS max_celsius,
        avg(temp_celsius::DOUBLE) AS avg_celsius
    FROM merged JOIN times USING (dt)
    WHERE isfinite(temp_celsius) AND temp_celsius BETWEEN -90 AND 60
    GROUP BY ALL
)
SELECT *,
    EXISTS (FROM timed_writes w WHERE w.id = days.id AND w.observed_at::DATE = obs_date) AS refreshed
FROM days
