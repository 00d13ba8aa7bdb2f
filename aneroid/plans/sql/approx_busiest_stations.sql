SELECT row_number() OVER (ORDER BY count(*) DESC, id)::INT AS place, id,
    count(*) AS est_messages, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM message_documents
WHERE id IS NOT NULL
GROUP BY id
QUALIFY place <= 10
