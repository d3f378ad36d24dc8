SELECT user_id, browser_type, list(event_date ORDER BY event_date) AS dates_active
FROM ($browser_days UNION SELECT user_id, browser_type, unnest(date_list) FROM $activity_map_explode)
GROUP BY ALL
