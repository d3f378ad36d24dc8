SELECT
    snapshot_date,
    count(DISTINCT user_id) FILTER (event_date = snapshot_date) AS daily_active,
    count(DISTINCT user_id) FILTER (event_date > snapshot_date - 7) AS weekly_active,
    count(DISTINCT user_id) AS monthly_active
FROM $log_days
LEFT JOIN $user_daily_hits ON event_date BETWEEN snapshot_date - 30 AND snapshot_date
GROUP BY ALL
