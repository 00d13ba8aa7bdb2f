WITH current_rows AS (
    SELECT id, observed_at, if(isfinite(temp_celsius) AND temp_celsius BETWEEN -90 AND 60, temp_celsius::DOUBLE, NULL) AS celsius
    FROM timed_writes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY observed_at DESC, seq DESC, pos) = 1
)
SELECT country, count(*) AS n_stations, max(observed_at) AS latest_at,
    avg(celsius) AS avg_celsius, max(celsius) AS max_celsius,
    first(id ORDER BY celsius DESC, id) FILTER (celsius IS NOT NULL) AS warmest_id
FROM current_rows LEFT JOIN stations USING (id)
GROUP BY country
