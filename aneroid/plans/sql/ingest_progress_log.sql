WITH dated AS (
    SELECT received_at::DATE AS batch_date, topic_partition, topic_offset,
        CASE WHEN doc IS NULL THEN 'malformed'
            WHEN weather IS NULL OR len(weather) = 0 THEN 'no_condition'
            WHEN id IS NULL OR dt IS NULL THEN 'no_key'
            WHEN observed_at IS NULL THEN 'bad_time' ELSE 'good' END AS fault
    FROM topic_messages JOIN message_documents USING (seq) LEFT JOIN times USING (dt)
), batches AS (
    SELECT batch_date, count(*) AS n_messages,
        count(*) FILTER (fault = 'malformed') AS n_malformed,
        count(*) FILTER (fault = 'no_condition') AS n_no_condition,
        count(*) FILTER (fault = 'no_key') AS n_no_key,
        count(*) FILTER (fault IN ('good', 'bad_time')) AS n_accepted,
        count(*) FILTER (fault = 'bad_time') AS n_bad_time
    FROM dated GROUP BY ALL
), unread AS (
    SELECT b.batch_date,
        max(topic_offset) - max(topic_offset) FILTER (d.batch_date <= b.batch_date) AS n
    FROM batches b, dated d GROUP BY b.batch_date, topic_partition
), lagging AS (
    FROM batches JOIN (SELECT batch_date, sum(n)::BIGINT AS offset_lag FROM unread GROUP BY ALL) USING (batch_date)
)
SELECT if(batch_date < '2024-04-09', 1, 2) AS run_no, false AS replayed, * FROM lagging
UNION ALL
SELECT 2, true, * FROM lagging
WHERE batch_date = (SELECT max(batch_date) FROM batches WHERE batch_date < '2024-04-09')
