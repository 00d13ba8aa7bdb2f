SELECT lookup_id, station_id, wanted_at, observed_at, temp_celsius, humidity, wind_speed, weather_main
FROM weather_lookups LEFT JOIN readings
    ON id = station_id AND epoch_us(wanted_at) - epoch_us(observed_at) BETWEEN 0 AND 10800 * 1000000::BIGINT
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY observed_at DESC) = 1
