SELECT id, count(*) FILTER (daylight) AS n_day, count(*) FILTER (NOT daylight) AS n_night,
    avg(celsius) FILTER (daylight) AS day_celsius, avg(celsius) FILTER (NOT daylight) AS night_celsius,
    day_celsius - night_celsius AS contrast_celsius
FROM (SELECT *, sec >= sys_sunrise AND sec < sys_sunset AS daylight FROM temperatures)
WHERE sys_sunset > sys_sunrise
GROUP BY id
