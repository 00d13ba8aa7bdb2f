SELECT lookup_id, station_id, wanted_at, observed_at, temp_celsius, weather_main
FROM weather_lookups LEFT JOIN readings
    ON id = station_id AND epoch_us(observed_at) - epoch_us(wanted_at) BETWEEN 0 AND 3600 * 1000000::BIGINT
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY observed_at) = 1
