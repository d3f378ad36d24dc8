WITH seen AS (
    SELECT
        snapshot_date,
        dates_active = [snapshot_date] AS is_new,
        snapshot_date IN dates_active AS today,
        (snapshot_date - 1) IN dates_active AS day_before
    FROM $user_snapshots
)
SELECT
    snapshot_date,
    count(*) FILTER (is_new) AS new_users,
    count(*) FILTER (today AND day_before) AS retained_users,
    count(*) FILTER (today) - new_users - retained_users AS resurrected_users,
    count(*) FILTER (day_before) - retained_users AS churned_users,
    count(*) FILTER (NOT today) - churned_users AS dormant_users
FROM $log_days
LEFT JOIN seen USING (snapshot_date)
GROUP BY snapshot_date
