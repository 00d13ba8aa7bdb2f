WITH stand_ins AS (
    SELECT id_a AS id, id_b AS neighbour_id FROM distances
    WHERE id_a <> id_b AND km <= 100
    QUALIFY row_number() OVER (PARTITION BY id_a ORDER BY round(km, 9), id_b) <= 3
),
habits AS (
    SELECT s.id, s.neighbour_id, avg(a.celsius - b.celsius) AS difference,
        1 / (var_pop(a.celsius - b.celsius) + 0.01) AS weight
    FROM stand_ins s
    JOIN station_hours a ON a.id = s.id
    JOIN station_hours b ON b.id = s.neighbour_id AND b.hour_start = a.hour_start
    GROUP BY ALL HAVING count(*) >= 12
),
spans AS (SELECT id, min(hour_start) AS first, max(hour_start) AS last FROM station_hours GROUP BY id)
SELECT h.id, b.hour_start, count(*) AS n_stand_ins,
    sum(weight * (b.celsius + difference)) / sum(weight) AS estimated_celsius
FROM habits h
JOIN spans s ON s.id = h.id
JOIN station_hours b ON b.id = h.neighbour_id AND b.hour_start BETWEEN s.first AND s.last
ANTI JOIN station_hours own ON own.id = h.id AND own.hour_start = b.hour_start
GROUP BY ALL
