SELECT r.seq, r.station_id, r.fetched_at, id, name,
    if(json_type(doc, '$.dt') LIKE '%BIGINT', try_cast(dt AS BIGINT), NULL) AS dt,
    if(temp IS NOT NULL, doc ->> '$.main.temp', NULL)::DOUBLE AS temp,
    humidity, cod, len(weather)::INT AS n_conditions
FROM api_responses r JOIN calls USING (seq)
