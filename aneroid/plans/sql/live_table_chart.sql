WITH history AS (
    SELECT id, observed_at, floor(batch / 12)::INT AS first_poll, seq,
        if(isfinite(temp_celsius), round_even(temp_celsius::DOUBLE * 100, 0), NULL) AS hundredths
    FROM timed_writes
    QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY first_poll, seq DESC, pos) = 1
)
SELECT id, observed_at, first_poll, seq,
    row_number() OVER (PARTITION BY id ORDER BY observed_at) AS point_no,
    hundredths / 100 AS temp_celsius,
    avg(hundredths) OVER (PARTITION BY id) / 100 AS avg_temp_celsius
FROM history
