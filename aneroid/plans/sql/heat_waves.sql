WITH hot AS (
    SELECT id, (observed_at + to_seconds(timezone))::DATE AS day, max(celsius) AS high
    FROM temperatures
    WHERE timezone IS NOT NULL
    GROUP BY ALL
    HAVING high >= 30
)
SELECT id, min(day) AS first_date, max(day) AS last_date, count(*)::INT AS n_days,
    max(high) AS peak_celsius, first(day ORDER BY high DESC, day) AS peak_date
FROM (SELECT *, day - row_number() OVER (PARTITION BY id ORDER BY day)::INT AS wave FROM hot)
GROUP BY id, wave
HAVING count(*) >= 3
