SELECT seq, doc IS NOT NULL AS well_formed, id, dt, temp FROM message_documents
