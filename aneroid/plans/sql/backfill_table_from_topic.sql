WITH incoming AS (
    SELECT * FROM observations WHERE false
    UNION ALL BY NAME
    SELECT * EXCLUDE (seq) FROM ingested
)
SELECT i.*,
    CASE WHEN o.id IS NULL THEN 'inserted'
        WHEN i IS NOT DISTINCT FROM o THEN 'unchanged'
        ELSE 'updated' END AS merge_action
FROM incoming i LEFT JOIN observations o ON o.id = i.id AND o.dt = i.dt
UNION ALL
SELECT *, 'kept' FROM observations ANTI JOIN incoming USING (id, dt)
