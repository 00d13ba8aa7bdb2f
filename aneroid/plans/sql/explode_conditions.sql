SELECT seq, pos, weather_id AS id, weather_main AS main, weather_description AS description,
    weather_icon AS icon
FROM message_conditions
