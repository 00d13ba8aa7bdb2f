WITH limits (measure, low, high) AS (VALUES
    ('temp_celsius', -90, 60), ('humidity', 0, 100), ('pressure', 850, 1100), ('wind_speed', 0, 120),
    ('wind_deg', 0, 360), ('clouds_all', 0, 100), ('visibility', 0, 100000)
),
measured AS (
    UNPIVOT (
        SELECT id, dt, COLUMNS('^(temp_celsius|humidity|pressure|wind_speed|wind_deg|clouds_all|visibility)$')::DOUBLE
        FROM observations
    ) ON COLUMNS(* EXCLUDE (id, dt)) INTO NAME measure VALUE amount
)
SELECT id, dt, measure,
    CASE WHEN NOT isfinite(amount) THEN 'not_finite' WHEN amount < low THEN 'too_low' ELSE 'too_high' END AS problem,
    if(isfinite(amount), amount, NULL) AS bad_value
FROM measured JOIN limits USING (measure)
WHERE NOT isfinite(amount) OR amount NOT BETWEEN low AND high
