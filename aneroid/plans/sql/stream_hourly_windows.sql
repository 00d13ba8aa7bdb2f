SELECT id, date_trunc('hour', observed_at) AS hour_start, count(*) AS n_readings,
    avg(celsius) AS avg_celsius, min(celsius) AS min_celsius, max(celsius) AS max_celsius
FROM (
    SELECT *, if(isfinite(temp_celsius) AND temp_celsius BETWEEN -90 AND 60, temp_celsius::DOUBLE, NULL) AS celsius
    FROM ingested JOIN times USING (dt)
)
GROUP BY ALL
