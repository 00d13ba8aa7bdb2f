SELECT * EXCLUDE (pos) FROM message_conditions
WHERE pos = 0 AND id IS NOT NULL AND dt IS NOT NULL
