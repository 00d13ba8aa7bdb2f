SELECT id, sector, speed_class, count(*) AS n_readings,
    count(*) / sum(count(*)) OVER (PARTITION BY id) AS share, avg(wind_speed::DOUBLE) AS avg_wind_speed
FROM (
    SELECT *,
        if(wind_speed < 0.5, 'calm', ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][(wind_deg + 22) // 45 + 1])
            AS sector,
        CASE WHEN wind_speed < 0.5 THEN 'calm' WHEN wind_speed < 4 THEN 'light'
            WHEN wind_speed < 8 THEN 'moderate' ELSE 'strong' END AS speed_class
    FROM observations
    WHERE isfinite(wind_speed) AND wind_speed BETWEEN 0 AND 120 AND wind_deg BETWEEN 0 AND 360
)
GROUP BY id, sector, speed_class
