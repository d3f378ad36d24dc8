SELECT
    user_id,
    to_json(map_from_entries(list((browser_type, numbers) ORDER BY browser_type)))::TEXT AS datelist_int
FROM (SELECT *, [strftime(day, '%Y%m%d')::INT FOR day IN dates_active] AS numbers FROM $browser_dates)
GROUP BY ALL
