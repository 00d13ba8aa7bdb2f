SELECT seq, topic_partition, topic_offset,
    CASE WHEN doc IS NULL THEN 'malformed'
        WHEN weather IS NULL OR len(weather) = 0 THEN 'no_condition'
        WHEN id IS NULL OR dt IS NULL THEN 'no_key' END AS reason,
    sha256(value) AS value_sha256
FROM topic_messages JOIN message_documents USING (seq)
WHERE reason IS NOT NULL
