SELECT id, observed_at, weather_icon AS icon_url,
    regexp_replace(printf('%.2f', hundredths / 100 + 0), '0$', '') || '°C' AS temp_label,
    strftime(make_timestamp(sys_sunrise::BIGINT * 1000000), '%H:%M') AS sunrise_label,
    strftime(make_timestamp(sys_sunset::BIGINT * 1000000), '%H:%M') AS sunset_label,
    humidity || ' %' AS humidity_label,
    pressure || ' hPa' AS pressure_label,
    CASE WHEN isfinite(wind_speed) THEN
        regexp_replace(printf('%.2f', round_even(wind_speed::DOUBLE * 100, 0) / 100 + 0), '0$', '')
    END || ' m/s' AS wind_speed_label,
    wind_deg || '°' AS wind_deg_label,
    clouds_all || ' %' AS clouds_label,
    visibility || ' meters' AS visibility_label
FROM readings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY observed_at DESC) = 1
