WITH accepted AS (
    SELECT * FROM (
        SELECT DISTINCT id, seq, observed_at, temp_celsius FROM timed_writes
        WHERE pos = 0 AND isfinite(temp_celsius) AND temp_celsius BETWEEN -90 AND 60
    )
    QUALIFY coalesce(observed_at > max(observed_at) OVER (
        PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
),
decisive AS (
    SELECT id, observed_at, temp_celsius <= 0 AS frozen FROM accepted
    WHERE temp_celsius <= 0 OR temp_celsius >= 2
    QUALIFY frozen <> lag(frozen, 1, false) OVER (PARTITION BY id ORDER BY observed_at)
),
alerts AS (
    SELECT id, observed_at AS opened_at,
        lead(observed_at) OVER (PARTITION BY id ORDER BY observed_at) AS cleared_at
    FROM decisive
    QUALIFY frozen
)
SELECT id, opened_at, cleared_at, count(*) AS n_readings, min(temp_celsius) AS min_celsius
FROM alerts JOIN accepted USING (id)
WHERE observed_at >= opened_at AND (cleared_at IS NULL OR observed_at < cleared_at)
GROUP BY ALL
