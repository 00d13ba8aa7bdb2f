SELECT id, dt,
    CASE WHEN isfinite(temp_celsius) THEN
        regexp_replace(printf('%.2f', round_even(temp_celsius::DOUBLE * 100, 0) / 100 + 0), '0$', '')
    END || '°C' AS temp_celsius,
    CASE WHEN isfinite(wind_speed) THEN
        regexp_replace(printf('%.2f', round_even(wind_speed::DOUBLE * 100, 0) / 100 + 0), '0$', '')
    END || ' m/s' AS wind_speed,
    humidity || ' %' AS humidity, pressure || ' hPa' AS pressure, wind_deg || '°' AS wind_deg,
    clouds_all || ' %' AS clouds_all, visibility || ' meters' AS visibility
FROM observations
