WITH stored AS (
    SELECT id, dt, seq FROM last_writes
    UNION ALL
    SELECT id, dt, NULL FROM observations ANTI JOIN last_writes USING (id, dt)
)
SELECT id, count(*) AS n_rows, count(seq) AS n_written, count(DISTINCT observed_at::DATE) AS n_days,
    min(observed_at::DATE) AS first_date, max(observed_at::DATE) AS last_date
FROM stored LEFT JOIN times USING (dt) GROUP BY id
