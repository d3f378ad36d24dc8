SELECT
    user_id,
    to_json(map_from_entries(list((browser_type, dates_active) ORDER BY browser_type)))::TEXT AS activity
FROM $browser_dates
GROUP BY ALL
