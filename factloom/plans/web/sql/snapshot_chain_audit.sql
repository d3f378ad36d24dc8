WITH chained AS (
    SELECT
        today.user_id,
        today.snapshot_date,
        coalesce(today.dates_active, []) AS dates,
        [day FOR day IN dates IF day IS NOT NULL] AS known,
        [day FOR day IN eve.dates_active IF day <= eve.snapshot_date] AS owed,
        eve.user_id IS NULL
            AND today.snapshot_date > min(today.snapshot_date) OVER (PARTITION BY today.user_id) AS after_gap
    FROM stored_user_snapshots AS today
    LEFT JOIN stored_user_snapshots AS eve
        ON eve.user_id = today.user_id AND eve.snapshot_date = today.snapshot_date - 1
),
checked AS (
    SELECT user_id, snapshot_date, unnest([
        if(len(dates) = 0, 'no_dates', NULL),
        if(len(known) < len(dates), 'null_date', NULL),
        if(list_bool_or([day > snapshot_date FOR day IN known]), 'future_date', NULL),
        if(list_bool_or([known[i] <= known[i + 1] FOR i IN range(1, len(known))]), 'bad_order', NULL),
        if(after_gap, 'gap', NULL),
        if(NOT list_has_all(known, owed), 'history_lost', NULL)
    ]) AS problem
    FROM chained
)
SELECT * FROM checked WHERE problem IS NOT NULL
