WITH daily AS $user_daily_hits,
slots AS (
    SELECT user_id, month_start, month_start + unnest(range(day(last_day(month_start))))::INT AS event_date
    FROM (SELECT DISTINCT user_id, date_trunc('month', event_date)::DATE AS month_start FROM daily)
)
SELECT
    user_id,
    month_start,
    'site_hits' AS metric_name,
    list(coalesce(num_site_hits, 0)::DOUBLE ORDER BY event_date) AS metric_array
FROM slots
LEFT JOIN daily USING (user_id, event_date)
WHERE event_date <= (SELECT max(event_date) FROM daily)
GROUP BY ALL
