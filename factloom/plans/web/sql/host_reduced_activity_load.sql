SELECT
    host,
    month_start,
    'site_hits' AS metric_name,
    list(users ORDER BY event_date) AS user_array,
    list(hits ORDER BY event_date) AS metric_array
FROM $host_month_slots
WHERE month_start = '2023-01-01'
GROUP BY ALL
