SELECT id, poll, sum(count(*)) OVER so_far::BIGINT AS n_obs,
    min(min(observed_at)) OVER so_far AS first_dt, max(max(observed_at)) OVER so_far AS last_dt,
    sum(sum(hundredths)) OVER so_far / nullif(100 * sum(count(hundredths)) OVER so_far, 0) AS avg_temp_celsius
FROM first_polled GROUP BY id, poll
WINDOW so_far AS (PARTITION BY id ORDER BY poll)
