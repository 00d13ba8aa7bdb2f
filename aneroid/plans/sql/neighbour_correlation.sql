SELECT id_a, id_b, km AS distance_km, count(*) AS n_hours,
    if(min(a.celsius) < max(a.celsius) AND min(b.celsius) < max(b.celsius), corr(a.celsius, b.celsius), NULL)
        AS correlation,
    avg(a.celsius - b.celsius) AS mean_difference
FROM distances
JOIN station_hours a ON a.id = id_a
JOIN station_hours b ON b.id = id_b AND b.hour_start = a.hour_start
WHERE km <= 50 AND id_a < id_b
GROUP BY id_a, id_b, km
HAVING n_hours >= 24
