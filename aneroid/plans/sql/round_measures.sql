SELECT id, dt,
    if(isfinite(temp_celsius), round_even(temp_celsius::DOUBLE * 100, 0) / 100, NULL) AS temp_celsius,
    if(isfinite(wind_speed), round_even(wind_speed::DOUBLE * 100, 0) / 100, NULL) AS wind_speed
FROM observations
