SELECT * EXCLUDE (doc, weather), len(weather)::INT AS n_conditions FROM message_documents
WHERE doc IS NOT NULL
