SELECT seq, id, name, dt, count(*)::INT AS n_conditions,
    max(weather_icon) FILTER (pos = 0) AS first_icon,
    max(weather_icon) FILTER (pos = 1) AS second_icon,
    temp, humidity, pressure, wind_speed, wind_deg, clouds_all, visibility
FROM published
GROUP BY ALL
