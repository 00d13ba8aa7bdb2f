SELECT obs_date, cell_lat, cell_lon, count(*) AS n_stations, sum(n)::BIGINT AS n_readings,
    avg(mean) AS avg_celsius
FROM (
    SELECT observed_at::DATE AS obs_date, if(coord_lat = 90, 89, floor(coord_lat))::INT AS cell_lat,
        if(coord_lon = 180, -180, floor(coord_lon))::INT AS cell_lon, id, count(*) AS n, avg(celsius) AS mean
    FROM temperatures
    WHERE coord_lat BETWEEN -90 AND 90 AND coord_lon BETWEEN -180 AND 180
    GROUP BY ALL
)
GROUP BY ALL
