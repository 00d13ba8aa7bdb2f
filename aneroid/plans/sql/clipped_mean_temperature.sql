WITH RECURSIVE passes AS (
    SELECT id, count(*) AS n_readings, 0 AS n_rounds, list(temp_celsius::DOUBLE) AS kept
    FROM readings
    WHERE isfinite(temp_celsius)
    GROUP BY id
    UNION ALL
    SELECT id, n_readings, n_rounds + 1, list_filter(kept, lambda t: abs(t - mean) <= reach) AS remaining
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) * (1 + 1e-12) AS reach FROM passes)
    WHERE len(remaining) < len(kept)
)
SELECT id, n_readings, len(kept) AS n_kept, n_rounds,
    list_avg(kept) AS mean_celsius, list_stddev_pop(kept) AS stddev_celsius
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY id)
