SELECT host, event_date, count(DISTINCT user_id) AS num_users, count(*) AS site_hits
FROM $distinct_visits
GROUP BY ALL
