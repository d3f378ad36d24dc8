SELECT 'site_hits' AS metric_name, month_start, daily_date, sum(hits) AS total_daily_hits
FROM $user_month_slots
WHERE daily_date <= '2023-01-03'
GROUP BY ALL
