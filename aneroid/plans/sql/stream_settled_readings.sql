WITH usable AS (
    SELECT DISTINCT seq, id, observed_at, floor(batch / 12)::INT AS round_no, temp_celsius
    FROM timed_writes WHERE pos = 0
), rounds AS (
    SELECT round_no, cutoff, lag(cutoff) OVER (ORDER BY round_no) AS earlier_cutoff
    FROM (
        SELECT round_no, max(max(observed_at)) OVER (ORDER BY round_no) - INTERVAL 2 HOUR AS cutoff
        FROM usable GROUP BY round_no
    )
), kept AS (
    SELECT usable.*, coalesce(observed_at <= earlier_cutoff, false) AS is_late,
        (SELECT min(r.round_no) FROM rounds r WHERE r.cutoff >= observed_at) AS reached_in
    FROM usable JOIN rounds USING (round_no)
    QUALIFY is_late OR row_number() OVER (PARTITION BY id, observed_at, is_late ORDER BY seq DESC) = 1
)
SELECT seq, id, observed_at, round_no, temp_celsius,
    CASE WHEN is_late THEN 'late' WHEN reached_in IS NULL THEN 'open' ELSE 'settled' END AS status,
    if(is_late, NULL, reached_in) AS settled_round
FROM kept
