SELECT user_id, event_time::DATE AS event_date, count(*) AS num_site_hits
FROM web_events
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
