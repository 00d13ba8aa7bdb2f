WITH polled AS (
    SELECT poll, id, observed_at FROM table_polls JOIN times USING (dt)
), marks AS (
    SELECT poll, watermark, lag(watermark, 1, TIMESTAMP '1970-01-01') OVER (ORDER BY poll) AS earlier
    FROM (
        SELECT poll,
            greatest(max(max(observed_at)) OVER (ORDER BY poll) - INTERVAL 6 HOUR, TIMESTAMP '1970-01-01')
                AS watermark
        FROM (SELECT DISTINCT poll FROM table_polls) LEFT JOIN polled USING (poll) GROUP BY poll
    )
), history AS (
    SELECT observed_at, min(poll) AS first_poll FROM polled JOIN marks USING (poll)
    WHERE observed_at > earlier GROUP BY id, observed_at
)
SELECT poll, earlier AS watermark,
    (SELECT count(*) FROM table_polls p WHERE p.poll = m.poll) AS n_rows,
    (SELECT count(*) FROM history WHERE first_poll = m.poll) AS n_new,
    (SELECT count(*) FROM polled p WHERE p.poll = m.poll AND observed_at <= earlier) AS n_late,
    (SELECT count(*) FROM history WHERE first_poll <= m.poll AND observed_at > earlier) AS n_remembered
FROM marks m
