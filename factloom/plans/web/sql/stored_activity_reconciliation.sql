WITH claims AS (
    SELECT user_id, unnest(dates_active) AS activity_date, 'snapshots' AS origin
    FROM (FROM stored_user_snapshots QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY user_id))
    UNION ALL
    SELECT user_id::TEXT, day, 'arrays'
    FROM (
        SELECT *, unnest(metric_array) AS hits, month_start + generate_subscripts(metric_array, 1)::INT - 1 AS day
        FROM stored_metric_arrays
    )
    WHERE metric_name = 'site_hits' AND hits > 0 AND NOT isnan(hits) AND day <= last_day(month_start)
    UNION ALL
    SELECT user_id::TEXT, unnest(date_list), 'maps' FROM $activity_map_explode
)
SELECT
    user_id,
    activity_date,
    bool_or(origin = 'snapshots') AS in_snapshots,
    bool_or(origin = 'arrays') AS in_arrays,
    bool_or(origin = 'maps') AS in_device_maps
FROM claims
WHERE activity_date IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT origin) < 3
