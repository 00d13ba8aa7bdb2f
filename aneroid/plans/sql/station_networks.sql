WITH RECURSIVE links AS MATERIALIZED (SELECT id_a, id_b FROM distances WHERE km <= 30),
reachable (id, other) AS (
    SELECT id, id FROM placed
    UNION
    SELECT id, id_b FROM reachable JOIN links ON id_a = other
)
SELECT id, min(other) AS network_id, count(*) AS network_size,
    (SELECT count(*) - 1 FROM links WHERE id_a = id) AS n_links
FROM reachable
GROUP BY id
