SELECT
    user_id,
    count(*) AS num_snapshots,
    min(snapshot_date) AS first_snapshot,
    max(snapshot_date) AS last_snapshot,
    max(last_snapshot) OVER () - first_snapshot + 1 - num_snapshots AS missing_snapshots
FROM stored_user_snapshots
GROUP BY user_id
