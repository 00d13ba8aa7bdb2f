SELECT id, min(observed_at) AS run_start, max(observed_at) AS run_end, count(*) AS n_readings,
    celsius AS stuck_celsius
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY sec)
        - row_number() OVER (PARTITION BY id, celsius ORDER BY sec) AS run
    FROM temperatures
)
GROUP BY id, celsius, run
HAVING count(*) >= 4 AND max(sec) - min(sec) >= 10800
