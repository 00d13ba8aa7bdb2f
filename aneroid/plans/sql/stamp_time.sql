SELECT seq, strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS dt FROM api_responses
