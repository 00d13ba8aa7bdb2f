SELECT topic_partition, date_trunc('hour', received_at) AS hour_start, count(*) AS n_messages,
    count(*) FILTER (coalesce(len(weather), 0) = 0 OR id IS NULL OR observed_at IS NULL) AS n_rejected,
    sum(coalesce(octet_length(value), 0))::BIGINT AS n_bytes,
    max(coalesce(octet_length(value), 0))::INT AS largest_bytes,
    n_messages / sum(n_messages) OVER (PARTITION BY hour_start) AS share
FROM topic_messages JOIN message_documents USING (seq) LEFT JOIN times USING (dt)
GROUP BY topic_partition, hour_start
