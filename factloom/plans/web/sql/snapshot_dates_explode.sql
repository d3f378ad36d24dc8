SELECT
    user_id,
    snapshot_date,
    generate_subscripts(dates_active, 1)::INT AS position,
    unnest(dates_active) AS date_active
FROM stored_user_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM stored_user_snapshots)
