WITH claims AS (
    SELECT id, dt, strftime(coalesce(
        if(regexp_full_match(dt, '[0-9]{9,10}'), make_timestamp(try_cast(dt AS BIGINT) * 1000000), NULL),
        if(length(dt) IN (19, 20) AND dt[19] BETWEEN '0' AND '9' AND dt[12:13] < '24' AND dt[18] < '6',
            try_strptime(dt, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S', '%d/%m/%Y %H:%M:%S']), NULL)
    ), '%Y-%m-%d %H:%M:%S') AS new_dt
    FROM observations
),
moves AS (
    SELECT id, min(dt) AS dt, new_dt FROM claims c
    WHERE new_dt IS NOT NULL AND NOT EXISTS (FROM observations o WHERE o.id = c.id AND o.dt = c.new_dt)
    GROUP BY ALL
),
checked AS (
    SELECT *, coalesce(
        isfinite(temp) AND temp BETWEEN -90 AND 60 AND abs(temp::DOUBLE + 273.15 - feels_like) <= 15, false
    ) AS is_celsius
    FROM observations LEFT JOIN moves USING (id, dt)
)
SELECT id, coalesce(new_dt, j.dt) AS dt, if(new_dt IS NULL, NULL, j.dt) AS stored_dt,
    if(is_celsius, (j.temp::DOUBLE + 273.15)::FLOAT, j.temp) AS temp,
    if(is_celsius, j.temp, temp_celsius) AS temp_celsius, if(is_celsius, j.temp, NULL) AS stored_temp
FROM checked j
WHERE is_celsius OR new_dt IS NOT NULL
