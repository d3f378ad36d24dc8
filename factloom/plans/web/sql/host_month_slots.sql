WITH daily AS $host_daily_traffic,
slots AS (
    SELECT host, month_start, month_start + unnest(range(day(last_day(month_start))))::INT AS event_date
    FROM (SELECT DISTINCT host, date_trunc('month', event_date)::DATE AS month_start FROM daily)
)
SELECT slots.*, coalesce(num_users, 0)::DOUBLE AS users, coalesce(site_hits, 0)::DOUBLE AS hits
FROM slots
LEFT JOIN daily USING (host, event_date)
