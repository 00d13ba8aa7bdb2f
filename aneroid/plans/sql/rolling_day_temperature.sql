SELECT id, observed_at, celsius, count(*) OVER day AS n_readings, avg(celsius) OVER day AS avg_celsius,
    min(celsius) OVER day AS min_celsius, max(celsius) OVER day AS max_celsius
FROM temperatures
WINDOW day AS (PARTITION BY id ORDER BY sec RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)
