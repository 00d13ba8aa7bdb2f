WITH days AS (
    SELECT id, observed_at::DATE AS obs_date, count(*) AS n_readings,
        avg(wind_speed::DOUBLE) AS avg_wind_speed,
        avg(wind_speed::DOUBLE * sin(radians(wind_deg))) AS east,
        avg(wind_speed::DOUBLE * cos(radians(wind_deg))) AS north
    FROM readings
    WHERE isfinite(wind_speed) AND wind_speed BETWEEN 0 AND 120 AND wind_deg BETWEEN 0 AND 360
    GROUP BY ALL
)
SELECT * EXCLUDE (east, north), sqrt(east * east + north * north) AS net_wind_speed,
    if(net_wind_speed >= 1e-6, (round(degrees(atan2(east, north)), 3) + 360) % 360, NULL) AS net_wind_deg,
    net_wind_speed / nullif(avg_wind_speed, 0) AS steadiness
FROM days
