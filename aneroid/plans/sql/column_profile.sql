WITH columns AS (SELECT column_name, column_type FROM (DESCRIBE observations)),
cells AS (
    SELECT column_name, text,
        CASE column_type WHEN 'VARCHAR' THEN length(text) WHEN 'FLOAT' THEN try_cast(text AS FLOAT)::DOUBLE
            ELSE try_cast(text AS DOUBLE) END AS size,
        if(column_type = 'FLOAT', (size + 0)::VARCHAR, text) AS identity
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM observations) ON COLUMNS(*) INTO NAME column_name VALUE text)
    JOIN columns USING (column_name)
)
SELECT column_name, (SELECT count(*) FROM observations) AS n_rows,
    (SELECT count(*) FROM observations) - count(text) AS n_null,
    count(*) FILTER (NOT isfinite(size)) AS n_not_finite,
    count(DISTINCT identity) FILTER (isfinite(size)) AS n_distinct,
    min(size) FILTER (isfinite(size)) AS min_value, max(size) FILTER (isfinite(size)) AS max_value
FROM columns LEFT JOIN cells USING (column_name)
GROUP BY column_name
