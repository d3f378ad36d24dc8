SELECT
    host,
    event_date,
    count(*) FILTER (arrival_date <= event_date) AS hits_before,
    count(*) AS hits_after,
    count(DISTINCT user_id) FILTER (arrival_date <= event_date) AS users_before,
    count(DISTINCT user_id) AS users_after
FROM $distinct_visits
GROUP BY ALL
HAVING max(arrival_date) > event_date
