WITH per_user AS (
    SELECT snapshot_date, user_id, count(*) AS days
    FROM $log_days
    JOIN $user_daily_hits ON event_date BETWEEN snapshot_date - 30 AND snapshot_date
    GROUP BY ALL
)
SELECT
    snapshot_date,
    active_days,
    count(*) FILTER (days = active_days) AS num_users,
    count(*) FILTER (days >= active_days) AS users_at_least
FROM (SELECT *, unnest(range(1, 32))::INT AS active_days FROM $log_days WHERE snapshot_date >= '2023-01-31')
LEFT JOIN per_user USING (snapshot_date)
GROUP BY ALL
