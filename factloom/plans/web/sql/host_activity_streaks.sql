WITH RECURSIVE active AS $active_host_days,
streaks AS (
    SELECT host, event_date AS snapshot_date, [event_date] AS dates_active
    FROM active
    ANTI JOIN (SELECT host, event_date + 1 AS event_date FROM active) USING (host, event_date)
    UNION ALL
    SELECT host, event_date, list_prepend(event_date, dates_active)
    FROM streaks
    JOIN active USING (host)
    WHERE event_date = snapshot_date + 1
)
SELECT * FROM streaks
