SELECT * EXCLUDE (received_at), event_time::DATE AS event_date, min(received_at)::DATE AS arrival_date
FROM web_events
WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND host IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
