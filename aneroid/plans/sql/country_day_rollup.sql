WITH station_days AS (
    SELECT id, sys_country AS country, observed_at::DATE AS obs_date,
        count(*) AS n, avg(celsius) AS mean, min(celsius) AS low, max(celsius) AS high
    FROM temperatures
    GROUP BY ALL
)
SELECT CASE grouping(country, obs_date) WHEN 0 THEN 'country_day' WHEN 1 THEN 'country' ELSE 'total' END
        AS grouping_level,
    country, obs_date, count(DISTINCT id) AS n_stations, sum(n)::BIGINT AS n_readings,
    avg(mean) AS avg_celsius, min(low) AS min_celsius, max(high) AS max_celsius
FROM station_days
GROUP BY ROLLUP (country, obs_date)
HAVING count(*) > 0
