WITH contents AS (
    SELECT 'user_cumulated' AS table_name, user_id AS entity, len(dates_active) AS content FROM $user_snapshots
    UNION ALL
    SELECT 'hosts_cumulated', host, len(dates_active) FROM $host_snapshots
    UNION ALL
    SELECT 'array_metrics', user_id::TEXT, sum(num_site_hits)
    FROM $user_daily_hits JOIN $log_days ON event_date = snapshot_date
    GROUP BY user_id, month(event_date)
    UNION ALL
    SELECT 'hosts_reduced_activity', host, count(*)
    FROM $distinct_visits JOIN $log_days ON event_date = snapshot_date
    GROUP BY host, month(event_date)
    UNION ALL
    SELECT 'user_devices_cumulated', user_id::TEXT, count(*) FROM $browser_days GROUP BY user_id
)
SELECT
    table_name,
    count(entity) AS num_rows,
    count(DISTINCT entity) AS num_entities,
    coalesce(sum(content), 0)::BIGINT AS content_total
FROM unnest(
    ['user_cumulated', 'hosts_cumulated', 'array_metrics', 'hosts_reduced_activity', 'user_devices_cumulated']
) AS built (table_name)
LEFT JOIN contents USING (table_name)
GROUP BY ALL
