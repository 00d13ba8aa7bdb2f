SELECT id, count(*) OVER station AS n_obs, observed_at AS last_dt,
    avg(hundredths) OVER station / 100 AS avg_temp_celsius, hundredths / 100 AS temp_celsius,
    weather_icon, humidity, pressure, wind_speed, wind_deg, clouds_all, visibility, sys_sunrise,
    sys_sunset
FROM first_polled
WINDOW station AS (PARTITION BY id)
QUALIFY observed_at = max(observed_at) OVER station
