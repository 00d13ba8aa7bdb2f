WITH marked AS (
    SELECT id, observed_at, sec, lower(trim(weather_main, ' ')) AS weather_group,
        weather_group <> lag(weather_group) OVER series OR sec - lag(sec) OVER series > 14400 AS starts
    FROM readings
    WHERE weather_group <> ''
    WINDOW series AS (PARTITION BY id ORDER BY sec)
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY sec) AS spell FROM marked)
SELECT id, min(observed_at) AS spell_start, max(observed_at) AS spell_end, weather_group,
    count(*) AS n_readings, max(sec) - min(sec) AS duration_seconds
FROM numbered
GROUP BY id, spell, weather_group
