WITH days AS (
    SELECT user_id, false AS is_current, unnest(list_append(metric_array[1:31], 0))::DOUBLE AS hits
    FROM stored_metric_arrays
    WHERE metric_name = 'site_hits' AND month_start = '2022-12-01'
    UNION ALL
    SELECT user_id, true, num_site_hits FROM $user_daily_hits WHERE event_date BETWEEN '2023-01-01' AND '2023-01-31'
)
SELECT
    user_id,
    coalesce(sum(hits) FILTER (NOT is_current), 0) AS previous_hits,
    (count(*) FILTER (NOT is_current AND hits > 0))::INT AS previous_days,
    coalesce(sum(hits) FILTER (is_current), 0) AS current_hits,
    (count(*) FILTER (is_current))::INT AS current_days,
    current_hits / nullif(previous_hits, 0) AS hits_ratio
FROM days
GROUP BY user_id
