WITH grid AS (
    SELECT id, unnest(generate_series(date_trunc('hour', min(observed_at)), max(observed_at), INTERVAL 1 HOUR))
        AS grid_time
    FROM temperatures
    GROUP BY id
)
SELECT grid.id, grid_time,
    if(a.sec = b.sec, a.celsius, a.celsius + (b.celsius - a.celsius) * (epoch(grid_time) - a.sec) / (b.sec - a.sec))
        AS celsius,
    b.sec - a.sec AS span_seconds
FROM grid
ASOF JOIN temperatures a ON a.id = grid.id AND grid_time >= a.observed_at
ASOF JOIN temperatures b ON b.id = grid.id AND grid_time <= b.observed_at
WHERE span_seconds <= 21600
