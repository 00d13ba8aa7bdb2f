SELECT id, observed_at, temp_celsius FROM readings ORDER BY id, observed_at
