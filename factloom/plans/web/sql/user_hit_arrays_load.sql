SELECT user_id, month_start, 'site_hits' AS metric_name, list(hits ORDER BY daily_date) AS metric_array
FROM $user_month_slots
WHERE month_start = '2023-01-01'
GROUP BY ALL
