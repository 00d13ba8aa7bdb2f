SELECT * EXCLUDE (pos, batch)
FROM (FROM observations UNION ALL BY NAME FROM last_writes)
QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY seq DESC NULLS LAST) = 1
