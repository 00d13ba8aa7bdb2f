WITH writes AS (
    SELECT id, dt, seq, temp_celsius, struct_pack(*COLUMNS(* EXCLUDE (seq, pos, batch))) AS written
    FROM sink_writes
    WHERE id IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, dt, seq ORDER BY pos) = 1
)
SELECT id, dt, count(*) AS n_writes, min(seq) AS first_seq, max(seq) AS last_seq,
    arg_min_null(temp_celsius, seq) AS first_temp_celsius,
    arg_max_null(temp_celsius, seq) AS last_temp_celsius,
    arg_min(written, seq) IS DISTINCT FROM arg_max(written, seq) AS differs
FROM writes
GROUP BY id, dt
HAVING count(*) > 1
