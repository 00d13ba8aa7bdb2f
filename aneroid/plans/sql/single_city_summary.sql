WITH stored AS (
    SELECT id, observed_at,
        if(isfinite(temp_celsius), round_even(temp_celsius::DOUBLE * 100, 0), NULL) AS hundredths
    FROM message_conditions JOIN times USING (dt)
    QUALIFY row_number() OVER (PARTITION BY dt ORDER BY seq DESC, pos) = 1
)
SELECT count(*) AS n_obs, min(observed_at) AS first_dt, max(observed_at) AS last_dt,
    avg(hundredths) / 100 AS avg_temp_celsius,
    arg_max_null(id, observed_at) AS latest_id,
    arg_max_null(hundredths, observed_at) / 100 AS latest_temp_celsius
FROM stored
HAVING count(*) > 0
