SELECT id, observed_at, celsius, 243.12 * g / (17.62 - g) AS dew_point_celsius,
    13.12 + 0.6215 * celsius - 11.37 * w + 0.3965 * celsius * w AS wind_chill_celsius
FROM (
    SELECT *,
        CASE WHEN humidity BETWEEN 1 AND 100 THEN ln(humidity / 100) + 17.62 * celsius / (243.12 + celsius) END AS g,
        CASE WHEN celsius <= 10 AND wind_speed::DOUBLE * 3.6 > 4.8 AND isfinite(wind_speed) AND wind_speed <= 120
            THEN (wind_speed::DOUBLE * 3.6) ** 0.16 END AS w
    FROM temperatures
)
