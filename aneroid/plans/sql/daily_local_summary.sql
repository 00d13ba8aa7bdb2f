SELECT id, (observed_at + to_seconds(timezone))::DATE AS local_date, count(*) AS n_readings,
    min(celsius) AS min_celsius, first(observed_at ORDER BY celsius, sec) AS min_at,
    max(celsius) AS max_celsius, first(observed_at ORDER BY celsius DESC, sec) AS max_at,
    greatest(18 - (min(celsius) + max(celsius)) / 2, 0) AS heating_degree_days,
    greatest((min(celsius) + max(celsius)) / 2 - 18, 0) AS cooling_degree_days
FROM temperatures
WHERE timezone IS NOT NULL
GROUP BY ALL
