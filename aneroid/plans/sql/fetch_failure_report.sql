SELECT station_id, fetched_at::DATE AS fetch_date, count(*) AS n_calls,
    count(*) FILTER (complete) AS n_complete,
    count(*) FILTER (body IS NULL) AS n_no_body,
    count(*) FILTER (body IS NOT NULL AND doc IS NULL) AS n_malformed,
    count(*) FILTER (doc IS NOT NULL AND NOT complete AND cod IS DISTINCT FROM 200) AS n_refused,
    count(*) FILTER (NOT complete AND cod = 200) AS n_incomplete,
    count(*) FILTER (attempt = 3 AND NOT complete) AS n_given_up
FROM calls
GROUP BY ALL
