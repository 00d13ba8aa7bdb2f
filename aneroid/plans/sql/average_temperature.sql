SELECT id, avg(hundredths) / 100 AS avg_temp_celsius FROM readings GROUP BY id
