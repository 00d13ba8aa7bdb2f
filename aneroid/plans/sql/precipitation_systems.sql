WITH RECURSIVE wet AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY hour_start, id) AS node
    FROM (
        SELECT DISTINCT id, date_trunc('hour', observed_at) AS hour_start
        FROM readings SEMI JOIN placed USING (id)
        WHERE weather_id BETWEEN 200 AND 699
    )
),
links AS MATERIALIZED (
    SELECT a.node AS source, b.node AS target
    FROM distances, range(-1, 2) AS steps (hours), wet a, wet b
    WHERE km <= 50 AND a.id = id_a AND b.id = id_b AND b.hour_start = a.hour_start + to_hours(hours)
),
-- Spread from every wet hour that has no earlier link; the earliest to arrive names the system.
reached (node, origin) AS (
    SELECT source, source FROM links GROUP BY source HAVING min(target) = source
    UNION
    SELECT target, origin FROM reached JOIN links ON source = node WHERE target > origin
)
SELECT min(hour_start) AS first_hour, arg_min(id, node) AS first_id, max(hour_start) AS last_hour,
    count(DISTINCT id) AS n_stations, count(*) AS n_wet_hours
FROM wet JOIN (SELECT node, min(origin) AS system FROM reached GROUP BY node) USING (node)
GROUP BY system
