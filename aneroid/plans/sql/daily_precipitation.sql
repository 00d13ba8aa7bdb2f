WITH amounts AS (
    SELECT id, observed_at,
        if(json_type(doc, '$.rain."1h"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), doc ->> '$.rain."1h"', NULL)::DOUBLE AS rain,
        if(json_type(doc, '$.snow."1h"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), doc ->> '$.snow."1h"', NULL)::DOUBLE AS snow
    FROM message_documents JOIN times USING (dt)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, date_trunc('hour', observed_at) ORDER BY observed_at DESC, seq DESC
    ) = 1
),
hours AS (
    SELECT id, observed_at::DATE AS obs_date,
        if(isfinite(rain) AND rain > 0, rain, 0) AS rain, if(isfinite(snow) AND snow > 0, snow, 0) AS snow
    FROM amounts
)
SELECT id, obs_date, count(*) AS n_hours, sum(rain) AS rain_mm, sum(snow) AS snow_mm,
    count(*) FILTER (rain + snow > 0) AS wet_hours, max(rain + snow) AS peak_hour_mm
FROM hours GROUP BY ALL
