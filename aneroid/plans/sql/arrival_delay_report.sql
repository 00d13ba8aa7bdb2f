WITH arrivals AS (
    SELECT id, floor(epoch(received_at))::BIGINT - epoch(observed_at)::BIGINT AS delay,
        observed_at < max(observed_at) OVER (PARTITION BY id ORDER BY seq) AS out_of_order
    FROM topic_messages JOIN message_documents USING (seq) JOIN times USING (dt)
    WHERE id IS NOT NULL
)
SELECT id, count(*) AS n_messages, count(*) FILTER (out_of_order) AS n_out_of_order,
    count(*) FILTER (delay > 3600) AS n_over_hour,
    median(delay::DOUBLE) AS median_delay_seconds, max(delay) AS max_delay_seconds
FROM arrivals
GROUP BY id
