SELECT d.id, d.dt, seq, c.weather_id, d.temp, d.humidity, d.pressure,
    coalesce(len(d.weather), 0) = 0 AS recovered
FROM message_documents d LEFT JOIN (FROM message_conditions WHERE pos = 0) c USING (seq)
WHERE d.id IS NOT NULL AND d.dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d.id, d.dt ORDER BY seq DESC) = 1
