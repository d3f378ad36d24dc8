WITH daily AS (SELECT * FROM $user_daily_hits WHERE event_date BETWEEN '2023-01-01' AND '2023-02-14')
SELECT months.user_id, month_start, snapshot_date AS daily_date, coalesce(num_site_hits, 0)::DOUBLE AS hits
FROM (SELECT DISTINCT user_id, date_trunc('month', event_date)::DATE AS month_start FROM daily) AS months
JOIN $log_days ON date_trunc('month', snapshot_date) = month_start
LEFT JOIN daily ON daily.user_id = months.user_id AND event_date = snapshot_date
