SELECT
    host,
    event_time::DATE AS event_date,
    count(*) FILTER (received_at < event_time::DATE + INTERVAL 48 HOUR) AS site_hits,
    count(*) - site_hits AS late_rows
FROM web_events
WHERE user_id IS NOT NULL AND host IS NOT NULL AND event_time IS NOT NULL
GROUP BY host, event_date
