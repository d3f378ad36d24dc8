SELECT DISTINCT host, event_time::DATE AS event_date
FROM web_events
WHERE user_id IS NOT NULL AND host IS NOT NULL AND event_time IS NOT NULL
