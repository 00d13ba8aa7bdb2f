SELECT country, observed_at::DATE AS obs_date,
    row_number() OVER (PARTITION BY country, observed_at::DATE ORDER BY max(celsius) DESC, id)::INT AS place,
    id, s.name, max(celsius) AS max_celsius, first(observed_at ORDER BY celsius DESC, sec) AS max_at
FROM temperatures JOIN stations s USING (id)
WHERE country IS NOT NULL
GROUP BY country, observed_at::DATE, id, s.name
QUALIFY place <= 3
