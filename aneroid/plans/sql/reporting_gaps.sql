SELECT id, lag(observed_at) OVER series AS gap_start, observed_at AS gap_end,
    sec - lag(sec) OVER series AS gap_seconds
FROM readings
WINDOW series AS (PARTITION BY id ORDER BY sec)
QUALIFY gap_seconds > 14400
