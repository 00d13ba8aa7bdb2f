SELECT * EXCLUDE (pos, batch) FROM last_writes
