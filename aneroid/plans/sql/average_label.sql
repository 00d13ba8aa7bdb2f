SELECT id, 'Avg Temp: ' || printf('%.2f', sum(hundredths) / (100 * count(hundredths))) || '°C' AS avg_label
FROM readings
GROUP BY id
