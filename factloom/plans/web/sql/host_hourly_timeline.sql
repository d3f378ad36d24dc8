SELECT host, event_date, event_hour, page, list_sort(list(event_time)) AS activity_list
FROM (
    SELECT
        host,
        event_time,
        event_time::DATE AS event_date,
        hour(event_time)::INT AS event_hour,
        (row_number() OVER (PARTITION BY host, event_date, event_hour ORDER BY event_time) - 1) // 100000 + 1 AS page
    FROM web_events
    WHERE host IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY ALL
