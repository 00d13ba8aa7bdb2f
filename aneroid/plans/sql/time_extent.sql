SELECT id, min(observed_at) AS first_dt, max(observed_at) AS last_dt FROM readings GROUP BY id
