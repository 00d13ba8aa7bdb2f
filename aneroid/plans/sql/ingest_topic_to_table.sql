SELECT * EXCLUDE (seq) FROM ingested
