SELECT DISTINCT user_id, browser_type, event_time::DATE AS event_date
FROM web_events
JOIN devices USING (device_id)
WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND browser_type IS NOT NULL
