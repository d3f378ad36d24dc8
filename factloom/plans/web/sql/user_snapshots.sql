SELECT user_id::TEXT AS user_id, snapshot_date, list(event_date ORDER BY event_date DESC) AS dates_active
FROM $user_daily_hits
JOIN $log_days ON event_date BETWEEN '2023-01-01' AND snapshot_date
GROUP BY ALL
