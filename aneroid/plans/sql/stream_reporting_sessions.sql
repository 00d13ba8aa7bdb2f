WITH marked AS (
    SELECT *, observed_at > lag(observed_at) OVER (PARTITION BY id ORDER BY observed_at) + INTERVAL 2 HOUR AS starts
    FROM (SELECT DISTINCT id, observed_at FROM timed_writes)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY observed_at) AS session FROM marked
)
SELECT id, min(observed_at) AS session_start, max(observed_at) AS session_end, count(*) AS n_readings
FROM numbered
GROUP BY id, session
