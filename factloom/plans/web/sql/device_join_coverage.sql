WITH sightings AS (
    SELECT device_id, true AS in_log FROM web_events
    UNION ALL BY NAME
    SELECT DISTINCT *, false AS in_log FROM devices
)
SELECT
    device_id,
    CASE WHEN bool_and(in_log) THEN 'unlisted' WHEN bool_or(in_log) THEN 'matched' ELSE 'unused' END AS status,
    count(*) FILTER (in_log) AS num_events,
    count(*) FILTER (NOT in_log) AS num_listings,
    count(DISTINCT browser_type) AS num_browsers
FROM sightings
WHERE device_id IS NOT NULL
GROUP BY device_id
