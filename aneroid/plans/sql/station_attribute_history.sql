WITH marked AS (
    SELECT *, (name, coord_lon, coord_lat, timezone) IS DISTINCT FROM
        lag((name, coord_lon, coord_lat, timezone)) OVER (PARTITION BY id ORDER BY sec) AS starts
    FROM readings
    WHERE name IS NOT NULL AND timezone IS NOT NULL AND isfinite(coord_lon) AND isfinite(coord_lat)
),
numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY sec))::INT AS version_no FROM marked
)
SELECT id, version_no, name, coord_lon, coord_lat, timezone, min(observed_at) AS valid_from,
    lead(min(observed_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to, count(*) AS n_readings
FROM numbered
GROUP BY id, version_no, name, coord_lon, coord_lat, timezone
