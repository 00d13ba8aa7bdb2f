SELECT id, make_timestamp(try_cast(dt AS UINTEGER)::BIGINT * 1000000) AS measured_at,
    count(*) AS n_fetches, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
    arg_min_null(temp, seq) AS temp, arg_min_null(humidity, seq) AS humidity,
    arg_min_null(weather_id, seq) AS weather_id
FROM calls
WHERE id IS NOT NULL AND json_type(doc, '$.dt') LIKE '%BIGINT' AND try_cast(dt AS UINTEGER) IS NOT NULL
GROUP BY ALL
