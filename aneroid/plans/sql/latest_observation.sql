SELECT id, observed_at, temp_celsius,
    weather_icon, humidity, pressure, wind_speed, wind_deg, clouds_all, visibility, sys_sunrise,
    sys_sunset
FROM readings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY observed_at DESC) = 1
