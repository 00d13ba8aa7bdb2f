WITH hours AS (
    SELECT id, date_trunc('hour', observed_at) AS hour_start, arg_max(weather_id, sec) AS weather_id
    FROM readings
    WHERE weather_id IS NOT NULL
    GROUP BY ALL
)
SELECT a.weather_id AS from_weather_id, b.weather_id AS to_weather_id,
    count(*) AS n_transitions, count(DISTINCT a.id) AS n_stations,
    count(*) / sum(count(*)) OVER (PARTITION BY a.weather_id) AS probability
FROM hours a JOIN hours b ON b.id = a.id AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
GROUP BY a.weather_id, b.weather_id
