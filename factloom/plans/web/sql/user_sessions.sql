WITH events AS (SELECT * FROM $distinct_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
starts AS (
    SELECT user_id, event_time AS session_start
    FROM events
    QUALIFY (event_time <= lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE)
        IS NOT TRUE
)
SELECT
    events.user_id,
    session_start,
    max(event_time) AS session_end,
    count(*) AS num_events,
    count(DISTINCT host) AS num_hosts
FROM events
ASOF JOIN starts ON events.user_id = starts.user_id AND event_time >= session_start
GROUP BY ALL
