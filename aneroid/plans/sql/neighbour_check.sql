SELECT a.id, a.hour_start, a.celsius AS station_celsius, median(b.celsius) AS neighbour_median,
    count(*) AS n_neighbours
FROM distances
JOIN station_hours a ON a.id = id_a
JOIN station_hours b ON b.id = id_b AND b.hour_start = a.hour_start
WHERE km <= 50 AND id_a <> id_b
GROUP BY ALL
HAVING n_neighbours >= 3 AND abs(station_celsius - neighbour_median) > 4
