SELECT * EXCLUDE (observed_at)
FROM (
    SELECT * EXCLUDE (seq, pos, batch) FROM last_writes
    UNION ALL BY NAME
    SELECT * FROM observations ANTI JOIN last_writes USING (id, dt)
) JOIN times USING (dt)
WHERE observed_at >= '2024-04-01'
