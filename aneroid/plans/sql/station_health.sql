WITH heard AS (
    SELECT id, max(observed_at) AS last_seen, count(*) FILTER (observed_at >= TIMESTAMP '2024-04-07') AS n
    FROM readings
    WHERE observed_at < TIMESTAMP '2024-04-08'
    GROUP BY id
)
SELECT id, name,
    CASE WHEN name IS NULL THEN 'unlisted' WHEN last_seen IS NULL THEN 'never_reported'
        WHEN n = 0 THEN 'silent' ELSE 'active' END AS status,
    last_seen, coalesce(n, 0) AS n_last_day,
    if(poll_seconds > 0, coalesce(n, 0) * poll_seconds / 86400, NULL) AS coverage
FROM stations FULL JOIN heard USING (id)
