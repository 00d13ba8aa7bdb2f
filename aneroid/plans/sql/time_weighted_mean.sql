SELECT id, count(*) AS n_readings, sum(weight)::BIGINT AS covered_seconds,
    sum(weight * celsius) / nullif(sum(weight), 0) AS weighted_celsius, avg(celsius) AS plain_celsius
FROM (
    SELECT *, least(coalesce(lead(sec) OVER (PARTITION BY id ORDER BY sec), sec) - sec, 10800) AS weight
    FROM temperatures
)
GROUP BY id
