SELECT id, observed_at, row_number() OVER (PARTITION BY id ORDER BY observed_at) AS point_no,
    hundredths / 100 AS temp_celsius,
    avg(hundredths) OVER (PARTITION BY id) / 100 AS avg_temp_celsius
FROM readings
