WITH stored AS (
    SELECT id, dt::TIMESTAMP AS observed_at, weather_icon,
        if(isfinite(temp_celsius), round_even(temp_celsius::DOUBLE * 100, 0), NULL) AS hundredths
    FROM published
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY seq DESC, pos) = 1
)
SELECT id, count(*) AS n_obs, min(observed_at) AS first_dt, max(observed_at) AS last_dt,
    avg(hundredths) / 100 AS avg_temp_celsius,
    arg_max_null(hundredths, observed_at) / 100 AS latest_temp_celsius,
    arg_max_null(weather_icon, observed_at) AS latest_icon
FROM stored
GROUP BY id
