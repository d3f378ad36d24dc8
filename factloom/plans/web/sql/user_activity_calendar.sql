SELECT
    user_id,
    DATE '2023-01-31' - age::INT AS series_date,
    list_contains(dates_active, series_date) AS is_active,
    is_active::BIGINT << (31 - age) AS bit_value
FROM (SELECT *, unnest(range(31)) AS age FROM $user_snapshots WHERE snapshot_date = '2023-01-31')
