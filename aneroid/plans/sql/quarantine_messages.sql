SELECT seq, topic_partition, topic_offset,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN weather IS NULL OR len(weather) = 0 THEN 'no_condition'
        WHEN id IS NULL OR dt IS NULL THEN 'no_key'
        WHEN observed_at IS NULL THEN 'bad_time' END AS reason,
    octet_length(value)::INT AS value_bytes
FROM topic_messages JOIN message_documents USING (seq) LEFT JOIN times USING (dt)
WHERE reason IS NOT NULL
