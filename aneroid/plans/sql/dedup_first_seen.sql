SELECT * FROM table_polls
QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY poll) = 1
