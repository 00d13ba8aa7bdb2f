SELECT id, date_trunc('hour', observed_at) - to_hours(hours_back) AS window_start,
    window_start + INTERVAL 3 HOUR AS window_end, wind_speed AS peak_wind_speed, observed_at AS peak_at
FROM timed_writes, range(3) AS offsets (hours_back)
WHERE isfinite(wind_speed) AND wind_speed BETWEEN 0 AND 120
QUALIFY row_number() OVER (PARTITION BY id, window_start ORDER BY wind_speed DESC, observed_at) = 1
