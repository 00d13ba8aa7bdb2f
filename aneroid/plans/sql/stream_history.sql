SELECT id, observed_at, poll AS first_poll, hundredths / 100 AS temp_celsius,
    weather_icon, humidity, pressure, wind_speed, wind_deg, clouds_all, visibility, sys_sunrise,
    sys_sunset
FROM first_polled
