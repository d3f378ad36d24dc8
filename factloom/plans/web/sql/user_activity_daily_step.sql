SELECT
    user_id,
    DATE '2023-01-01' AS snapshot_date,
    if(fresh.dates_active IS NULL, seed.dates_active, list_concat(fresh.dates_active, seed.dates_active)) AS dates_active
FROM (SELECT * FROM stored_user_snapshots WHERE snapshot_date = '2022-12-31') AS seed
FULL JOIN (SELECT * FROM $user_snapshots WHERE snapshot_date = '2023-01-01') AS fresh USING (user_id)
