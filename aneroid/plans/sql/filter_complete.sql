SELECT seq, station_id, attempt, fetched_at FROM api_responses
WHERE seq IN (SELECT seq FROM calls WHERE complete)
