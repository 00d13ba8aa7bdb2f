SELECT id, observed_at, bucket, celsius
FROM (
    SELECT *, (100 * (sec - min(sec) OVER station) // (max(sec) OVER station - min(sec) OVER station + 1))::INT
        AS bucket
    FROM temperatures
    WINDOW station AS (PARTITION BY id)
)
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY id, bucket ORDER BY sec),
    row_number() OVER (PARTITION BY id, bucket ORDER BY sec DESC),
    row_number() OVER (PARTITION BY id, bucket ORDER BY celsius, sec),
    row_number() OVER (PARTITION BY id, bucket ORDER BY celsius DESC, sec)
)
