SELECT id, count(*) AS n_readings, quantile_cont(celsius, 0.05) AS p05, quantile_cont(celsius, 0.25) AS p25,
    quantile_cont(celsius, 0.5) AS p50, quantile_cont(celsius, 0.75) AS p75, quantile_cont(celsius, 0.95) AS p95
FROM temperatures
GROUP BY id
