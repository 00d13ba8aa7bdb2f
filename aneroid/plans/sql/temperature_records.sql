WITH days AS (
    SELECT id, observed_at::DATE AS obs_date, max(celsius) AS high, min(celsius) AS low
    FROM temperatures GROUP BY ALL
),
extremes AS (
    SELECT id, obs_date, 'high' AS kind, high AS celsius, 1 AS sign FROM days
    UNION ALL SELECT id, obs_date, 'low', low, -1 FROM days
)
SELECT a.id, a.obs_date, a.kind, a.celsius,
    first(b.celsius ORDER BY b.sign * b.celsius DESC, b.obs_date) AS previous_celsius,
    first(b.obs_date ORDER BY b.sign * b.celsius DESC, b.obs_date) AS previous_date,
    count(*) AS n_earlier_days
FROM extremes a JOIN extremes b ON a.id = b.id AND a.kind = b.kind AND b.obs_date < a.obs_date
GROUP BY ALL
HAVING bool_and(a.sign * a.celsius > b.sign * b.celsius)
