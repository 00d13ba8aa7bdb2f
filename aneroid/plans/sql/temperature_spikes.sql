SELECT id, observed_at, celsius,
    lag(celsius) OVER series AS previous_celsius, lead(celsius) OVER series AS next_celsius
FROM temperatures
WINDOW series AS (PARTITION BY id ORDER BY sec)
QUALIFY sec - lag(sec) OVER series <= 14400 AND lead(sec) OVER series - sec <= 14400
    AND (celsius - previous_celsius > 8 AND celsius - next_celsius > 8
        OR previous_celsius - celsius > 8 AND next_celsius - celsius > 8)
