SELECT host, event_time::DATE AS event_date, list_sort(list(event_time)) AS activity_list
FROM web_events
WHERE host IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
