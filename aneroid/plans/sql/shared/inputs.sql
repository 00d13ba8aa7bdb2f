-- Definitions that every statement in the folder above can use.
-- Range checks on floats also ask for isfinite: Parquet's statistics leave NaN out, and DuckDB
-- drops a comparison that the statistics seem to prove.
WITH
texts AS (
    SELECT 'message' AS kind, seq, try(decode(value)) AS text FROM topic_messages
    UNION ALL
    SELECT DISTINCT 'response', seq, body FROM api_responses
),
-- doc is null unless the text is one JSON object; a mistyped field is null.
documents AS (
    SELECT kind, seq, doc,
        if(json_type(doc, '$.weather') = 'ARRAY', doc -> '$.weather[*]', NULL) AS weather,
        try_cast(if(json_type(doc, '$.id') LIKE '%BIGINT', doc ->> '$.id', NULL) AS BIGINT) AS id,
        if(json_type(doc, '$.coord.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), doc ->> '$.coord.lon', NULL)::FLOAT AS coord_lon,
        if(json_type(doc, '$.coord.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), doc ->> '$.coord.lat', NULL)::FLOAT AS coord_lat,
        if(json_type(doc, '$.base') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), doc ->> '$.base', NULL) AS base,
        if(json_type(doc, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), doc ->> '$.main.temp', NULL)::FLOAT AS temp,
        if(json_type(doc, '$.main.feels_like') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), doc ->> '$.main.feels_like', NULL)::FLOAT AS feels_like,
        if(json_type(doc, '$.main.temp_min') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), doc ->> '$.main.temp_min', NULL)::FLOAT AS temp_min,
        if(json_type(doc, '$.main.temp_max') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), doc ->> '$.main.temp_max', NULL)::FLOAT AS temp_max,
        try_cast(if(json_type(doc, '$.main.pressure') LIKE '%BIGINT', doc ->> '$.main.pressure', NULL) AS INT) AS pressure,
        try_cast(if(json_type(doc, '$.main.humidity') LIKE '%BIGINT', doc ->> '$.main.humidity', NULL) AS INT) AS humidity,
        try_cast(if(json_type(doc, '$.main.sea_level') LIKE '%BIGINT', doc ->> '$.main.sea_level', NULL) AS INT) AS sea_level,
        try_cast(if(json_type(doc, '$.main.grnd_level') LIKE '%BIGINT', doc ->> '$.main.grnd_level', NULL) AS INT) AS grnd_level,
        try_cast(if(json_type(doc, '$.visibility') LIKE '%BIGINT', doc ->> '$.visibility', NULL) AS INT) AS visibility,
        if(json_type(doc, '$.wind.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), doc ->> '$.wind.speed', NULL)::FLOAT AS wind_speed,
        try_cast(if(json_type(doc, '$.wind.deg') LIKE '%BIGINT', doc ->> '$.wind.deg', NULL) AS INT) AS wind_deg,
        try_cast(if(json_type(doc, '$.clouds.all') LIKE '%BIGINT', doc ->> '$.clouds.all', NULL) AS INT) AS clouds_all,
        if(json_type(doc, '$.dt') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), doc ->> '$.dt', NULL) AS dt,
        try_cast(if(json_type(doc, '$.sys.type') LIKE '%BIGINT', doc ->> '$.sys.type', NULL) AS INT) AS sys_type,
        try_cast(if(json_type(doc, '$.sys.id') LIKE '%BIGINT', doc ->> '$.sys.id', NULL) AS INT) AS sys_id,
        if(json_type(doc, '$.sys.country') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), doc ->> '$.sys.country', NULL) AS sys_country,
        try_cast(if(json_type(doc, '$.sys.sunrise') LIKE '%BIGINT', doc ->> '$.sys.sunrise', NULL) AS INT) AS sys_sunrise,
        try_cast(if(json_type(doc, '$.sys.sunset') LIKE '%BIGINT', doc ->> '$.sys.sunset', NULL) AS INT) AS sys_sunset,
        try_cast(if(json_type(doc, '$.timezone') LIKE '%BIGINT', doc ->> '$.timezone', NULL) AS INT) AS timezone,
        if(json_type(doc, '$.name') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), doc ->> '$.name', NULL) AS name,
        try_cast(if(json_type(doc, '$.cod') LIKE '%BIGINT', doc ->> '$.cod', NULL) AS INT) AS cod,
        if(json_type(doc, '$.temp_celsius') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), doc ->> '$.temp_celsius', NULL)::FLOAT AS temp_celsius
    FROM (
        SELECT *, CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text::JSON, NULL) END AS doc
        FROM texts
    )
),
conditions AS (
    SELECT * EXCLUDE (doc, weather, element, temp_celsius),
        (temp::DOUBLE - 273.15::DOUBLE)::FLOAT AS temp_celsius,
        try_cast(if(json_type(element, '$.id') LIKE '%BIGINT', element ->> '$.id', NULL) AS INT) AS weather_id,
        if(json_type(element, '$.main') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), element ->> '$.main', NULL) AS weather_main,
        if(json_type(element, '$.description') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), element ->> '$.description', NULL) AS weather_description,
        if(json_type(element, '$.icon') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), element ->> '$.icon', NULL) AS weather_icon
    FROM (
        SELECT *, unnest(weather) AS element, unnest(range(len(weather)))::INT AS pos FROM documents
    )
),
message_documents AS (SELECT * EXCLUDE (kind) FROM documents WHERE kind = 'message'),
message_conditions AS (SELECT * EXCLUDE (kind) FROM conditions WHERE kind = 'message'),
-- The message that the keyed table keeps for each station and dt.
ingested AS (
    SELECT * EXCLUDE (pos) FROM message_conditions
    WHERE pos = 0 AND id IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY seq DESC) = 1
),
calls AS (
    SELECT r.*, d.* EXCLUDE (kind, seq), c.weather_id, c.weather_icon,
        c.weather_icon IS NOT NULL AND d.temp IS NOT NULL AND d.humidity IS NOT NULL
            AND d.pressure IS NOT NULL AND d.wind_speed IS NOT NULL AND d.wind_deg IS NOT NULL
            AND d.clouds_all IS NOT NULL AND d.visibility IS NOT NULL AS complete
    FROM (SELECT DISTINCT * FROM api_responses) r
    JOIN documents d ON d.kind = 'response' AND d.seq = r.seq
    LEFT JOIN conditions c ON c.kind = 'response' AND c.seq = r.seq AND c.pos = 0
),
published AS (
    SELECT c.* EXCLUDE (kind) REPLACE (
        strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS dt,
        if(pos = 0, 'https://openweathermap.org/img/wn/' || c.weather_icon || '@2x.png', c.weather_icon)
            AS weather_icon
    )
    FROM conditions c JOIN calls USING (seq)
    WHERE kind = 'response' AND complete
),
-- Every dt that is a real time in the one accepted spelling.
times AS (
    SELECT dt, try_strptime(dt, '%Y-%m-%d %H:%M:%S') AS observed_at
    FROM (
        SELECT dt FROM observations UNION SELECT dt FROM sink_writes
        UNION SELECT dt FROM table_polls
        UNION SELECT try(decode(value)::JSON ->> '$.dt') FROM topic_messages
    )
    WHERE strftime(observed_at, '%Y-%m-%d %H:%M:%S') = dt AND length(dt) = 19 AND dt >= '0001'
),
readings AS (
    SELECT *, epoch(observed_at)::BIGINT AS sec,
        if(isfinite(temp_celsius), round_even(temp_celsius::DOUBLE * 100, 0), NULL) AS hundredths
    FROM observations JOIN times USING (dt)
),
temperatures AS (
    SELECT *, temp_celsius::DOUBLE AS celsius FROM readings WHERE isfinite(temp_celsius) AND temp_celsius BETWEEN -90 AND 60
),
station_hours AS (
    SELECT id, date_trunc('hour', observed_at) AS hour_start, avg(celsius) AS celsius
    FROM temperatures GROUP BY ALL
),
timed_writes AS (SELECT * FROM sink_writes JOIN times USING (dt) WHERE id IS NOT NULL),
last_writes AS (
    SELECT * FROM sink_writes WHERE id IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY seq DESC, pos) = 1
),
first_polled AS (
    SELECT *, if(isfinite(temp_celsius), round_even(temp_celsius::DOUBLE * 100, 0), NULL) AS hundredths
    FROM table_polls JOIN times USING (dt)
    QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY poll) = 1
),
placed AS (
    SELECT id, radians(coord_lat) AS lat, radians(coord_lon) AS lon FROM stations
    WHERE coord_lat BETWEEN -90 AND 90 AND coord_lon BETWEEN -180 AND 180
),
-- Every two placed stations, a station with itself included.
distances AS (
    SELECT a.id AS id_a, b.id AS id_b,
        2 * 6371 * asin(least(1, sqrt(
            sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2
        ))) AS km
    FROM placed a, placed b
)
