SELECT host, list(event_date ORDER BY event_date DESC) AS dates_active
FROM $active_host_days
GROUP BY ALL
