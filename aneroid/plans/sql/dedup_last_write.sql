SELECT id, dt, seq, pos, weather_id, temp_celsius FROM last_writes
