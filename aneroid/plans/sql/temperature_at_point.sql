WITH around AS (
    SELECT lookup_id, id, epoch_us(wanted_at) AS wanted,
        2 * 6371 * asin(least(1, sqrt(
            sin((radians(coord_lat) - lat) / 2) ** 2
            + cos(radians(coord_lat)) * cos(lat) * sin((radians(coord_lon) - lon) / 2) ** 2
        ))) AS km
    FROM (FROM weather_lookups WHERE coord_lat BETWEEN -90 AND 90 AND coord_lon BETWEEN -180 AND 180), placed
    WHERE km <= 50
),
contributions AS (
    SELECT lookup_id, celsius, 1 / greatest(km, 1) ** 2 AS weight
    FROM around ASOF JOIN temperatures t ON t.id = around.id AND wanted >= epoch_us(observed_at)
    WHERE wanted - epoch_us(observed_at) <= 10800 * 1000000::BIGINT
)
SELECT lookup_id, count(weight) AS n_stations, sum(weight * celsius) / sum(weight) AS celsius
FROM weather_lookups LEFT JOIN contributions USING (lookup_id)
GROUP BY lookup_id
