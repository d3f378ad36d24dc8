WITH known AS (
    SELECT DISTINCT user_id, day
    FROM (SELECT user_id, snapshot_date, unnest(dates_active) AS day FROM stored_user_snapshots)
    WHERE day <= snapshot_date
),
calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM stored_user_snapshots
),
repaired AS (
    SELECT user_id, snapshot_date, list(day ORDER BY day DESC) AS dates_active
    FROM known
    JOIN calendar ON day <= snapshot_date
    GROUP BY ALL
)
SELECT
    repaired.*,
    CASE
        WHEN old.user_id IS NULL THEN 'inserted'
        WHEN old.dates_active = repaired.dates_active THEN 'kept'
        ELSE 'rewritten'
    END AS action
FROM repaired
LEFT JOIN stored_user_snapshots AS old USING (user_id, snapshot_date)
