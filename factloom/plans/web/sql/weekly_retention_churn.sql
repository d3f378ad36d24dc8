WITH previous AS (
    SELECT snapshot_date, user_id, max(event_date) > snapshot_date - 7 AS came_back
    FROM $log_days
    JOIN $user_daily_hits ON event_date BETWEEN snapshot_date - 13 AND snapshot_date
    GROUP BY snapshot_date, user_id
    HAVING min(event_date) <= snapshot_date - 7
)
SELECT
    snapshot_date,
    count(user_id) AS previous_users,
    count(*) FILTER (came_back) AS retained_users,
    count(*) FILTER (NOT came_back) AS churned_users,
    avg(came_back::INT) AS retention_rate,
    avg((NOT came_back)::INT) AS churn_rate
FROM $log_days
LEFT JOIN previous USING (snapshot_date)
GROUP BY ALL
