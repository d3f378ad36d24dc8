SELECT user_id, browser_type, list(event_date ORDER BY event_date) AS dates_active FROM $browser_days GROUP BY ALL
