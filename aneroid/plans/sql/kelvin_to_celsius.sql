SELECT id, dt, temp, (temp::DOUBLE - 273.15::DOUBLE)::FLOAT AS celsius FROM observations
