SELECT
    host,
    snapshot_date AS event_date,
    count(*) FILTER (age = 0) AS site_hits,
    count(DISTINCT user_id) FILTER (age = 0) AS num_users,
    count(*) FILTER (age < 7) AS hits_7d,
    count(DISTINCT user_id) FILTER (age < 7) AS users_7d,
    hits_7d / nullif(count(*) FILTER (age BETWEEN 7 AND 13), 0) AS week_ratio
FROM (
    SELECT host, user_id, snapshot_date, snapshot_date - event_date AS age
    FROM $distinct_visits
    JOIN $log_days ON event_date BETWEEN '2023-01-01' AND snapshot_date
)
GROUP BY host, snapshot_date
