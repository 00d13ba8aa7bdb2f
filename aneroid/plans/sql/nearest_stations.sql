SELECT id_a AS id, row_number() OVER (PARTITION BY id_a ORDER BY round(km, 9), id_b)::INT AS place,
    id_b AS neighbour_id, km AS distance_km
FROM distances
WHERE id_a <> id_b
QUALIFY place <= 3
