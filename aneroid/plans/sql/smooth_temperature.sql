WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT id, observed_at, sec, celsius, row_number() OVER (PARTITION BY id ORDER BY sec) AS n
    FROM temperatures
),
smoothed AS (
    SELECT *, celsius AS smoothed_celsius FROM numbered WHERE n = 1
    UNION ALL
    SELECT t.*, t.celsius + 0.5 ** ((t.sec - s.sec) / 10800) * (s.smoothed_celsius - t.celsius)
    FROM smoothed s JOIN numbered t ON t.id = s.id AND t.n = s.n + 1
)
SELECT id, observed_at, celsius, smoothed_celsius FROM smoothed
