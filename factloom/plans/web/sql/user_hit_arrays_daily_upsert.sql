SELECT user_id, month_start, 'site_hits' AS metric_name, list(hits ORDER BY daily_date) AS metric_array
FROM $user_month_slots
WHERE daily_date <= '2023-02-02'
GROUP BY ALL
HAVING sum(hits) > 0
UNION ALL
SELECT * FROM stored_metric_arrays WHERE month_start < '2023-01-01'
