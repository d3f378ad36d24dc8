SELECT host, snapshot_date, list(event_date ORDER BY event_date DESC) AS dates_active
FROM $active_host_days
JOIN $log_days ON event_date BETWEEN '2023-01-01' AND snapshot_date
GROUP BY ALL
