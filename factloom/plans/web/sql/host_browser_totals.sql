SELECT
    grouping(month_start) = 0 AS by_month,
    grouping(host) = 0 AS by_host,
    grouping(browser_type) = 0 AS by_browser,
    month_start,
    host,
    browser_type,
    count(*) AS num_hits,
    count(DISTINCT user_id) AS num_users
FROM (SELECT *, date_trunc('month', event_date)::DATE AS month_start FROM $distinct_visits)
LEFT JOIN (SELECT device_id, min(browser_type) AS browser_type FROM devices GROUP BY ALL) USING (device_id)
GROUP BY CUBE (month_start, host, browser_type)
HAVING num_hits > 0
