SELECT id, count(*) AS n_obs, min(observed_at) AS first_dt, max(observed_at) AS last_dt,
    arg_max_null(hundredths, observed_at) / 100 AS latest_temp_celsius,
    sum(hundredths) / (100 * count(hundredths)) AS avg_temp_celsius,
    'Avg Temp: ' || printf('%.2f', avg_temp_celsius) || '°C' AS avg_label
FROM readings
GROUP BY id
