WITH steps AS (
    SELECT poll, lag(poll) OVER (ORDER BY poll) AS previous FROM (SELECT DISTINCT poll FROM table_polls)
    QUALIFY previous IS NOT NULL
),
seen AS (SELECT poll, id, dt, struct_pack(*COLUMNS(* EXCLUDE (poll))) AS r FROM table_polls),
new_rows AS (SELECT poll, id, dt, r AS new_row FROM seen JOIN steps USING (poll)),
old_rows AS (SELECT steps.poll, id, dt, r AS old_row FROM seen JOIN steps ON seen.poll = previous)
SELECT poll, id, dt,
    CASE WHEN old_row IS NULL THEN 'added' WHEN new_row IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    old_row.temp_celsius AS old_temp_celsius, new_row.temp_celsius AS new_temp_celsius
FROM new_rows FULL JOIN old_rows USING (poll, id, dt)
WHERE old_row IS DISTINCT FROM new_row
