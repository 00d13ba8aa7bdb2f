SELECT * RENAME (poll AS first_poll)
FROM (FROM observations UNION ALL BY NAME FROM table_polls) SEMI JOIN times USING (dt)
QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY poll NULLS FIRST) = 1
