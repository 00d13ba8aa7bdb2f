WITH days AS (SELECT id, observed_at::DATE AS day, avg(celsius) AS mean FROM temperatures GROUP BY ALL)
SELECT a.id, count(DISTINCT a.day) AS n_days, min(a.day) AS first_date, max(a.day) AS last_date,
    median((b.mean - a.mean) / (b.day - a.day)) AS celsius_per_day
FROM days a LEFT JOIN days b ON b.id = a.id AND b.day > a.day
GROUP BY a.id
