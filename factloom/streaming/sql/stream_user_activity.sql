SELECT user_id::TEXT AS user_id, list(event_date ORDER BY event_date DESC) AS dates_active
FROM $user_daily_hits
GROUP BY ALL
