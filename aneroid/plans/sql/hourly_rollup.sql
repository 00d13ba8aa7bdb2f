WITH hourly AS (SELECT *, date_trunc('hour', observed_at) AS hour_start FROM readings),
top AS (
    SELECT id, hour_start, weather_id AS top_weather_id FROM hourly WHERE weather_id IS NOT NULL
    GROUP BY id, hour_start, weather_id
    QUALIFY row_number() OVER (PARTITION BY id, hour_start ORDER BY count(*) DESC, weather_id) = 1
)
SELECT id, hour_start, count(*) AS n_readings,
    avg(temp_celsius::DOUBLE) FILTER (isfinite(temp_celsius) AND temp_celsius BETWEEN -90 AND 60) AS avg_celsius,
    min(temp_celsius::DOUBLE) FILTER (isfinite(temp_celsius) AND temp_celsius BETWEEN -90 AND 60) AS min_celsius,
    max(temp_celsius::DOUBLE) FILTER (isfinite(temp_celsius) AND temp_celsius BETWEEN -90 AND 60) AS max_celsius,
    avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS avg_humidity,
    avg(pressure) FILTER (pressure BETWEEN 850 AND 1100) AS avg_pressure,
    max(wind_speed::DOUBLE) FILTER (isfinite(wind_speed) AND wind_speed BETWEEN 0 AND 120) AS max_wind_speed,
    top_weather_id
FROM hourly LEFT JOIN top USING (id, hour_start)
GROUP BY ALL
