SELECT id, observed_at, pressure, last(observed_at) OVER baseline AS baseline_at,
    pressure - last(pressure) OVER baseline AS change_hpa
FROM readings
WHERE pressure BETWEEN 850 AND 1100
WINDOW baseline AS (PARTITION BY id ORDER BY sec RANGE BETWEEN 14400 PRECEDING AND 10800 PRECEDING)
