SELECT topic_partition, lag(topic_offset) OVER offsets + 1 AS first_missing,
    topic_offset - 1 AS last_missing, topic_offset - first_missing AS n_missing,
    lag(received_at) OVER offsets AS received_before, received_at AS received_after
FROM topic_messages
WINDOW offsets AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY n_missing > 0
