SELECT id, dt, seq, if(received_at < TIMESTAMPTZ '2024-04-08 06:00:00+00', 1, 2) AS run_no,
    weather_id, humidity, temp_celsius
FROM ingested JOIN topic_messages USING (seq)
