SELECT id, count(*) AS n_obs, min(observed_at) AS first_dt, max(observed_at) AS last_dt,
    avg(hundredths) / 100 AS avg_temp_celsius,
    arg_max_null(hundredths, observed_at) / 100 AS latest_temp_celsius,
    arg_max_null(humidity, observed_at) AS latest_humidity,
    arg_max_null(pressure, observed_at) AS latest_pressure,
    arg_max_null(weather_icon, observed_at) AS latest_icon
FROM first_polled
GROUP BY id
