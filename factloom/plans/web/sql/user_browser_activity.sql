SELECT user_id, browser_type, count(*) AS num_events, list(DISTINCT day ORDER BY day) AS event_dates
FROM (SELECT DISTINCT user_id, device_id, event_time::DATE AS day FROM web_events)
JOIN (SELECT DISTINCT * FROM devices) USING (device_id)
WHERE user_id IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
