WITH users AS (
    SELECT user_id, list(DISTINCT (event_date - DATE '2023-01-01') // 7) AS weeks, list_min(weeks)::INT AS cohort
    FROM $user_daily_hits
    WHERE event_date BETWEEN '2023-01-01' AND '2023-02-14'
    GROUP BY user_id
)
SELECT
    DATE '2023-01-01' + 7 * cohort AS cohort_week,
    (week - cohort)::INT AS week_offset,
    count(*) AS cohort_size,
    count(*) FILTER (week IN weeks) AS active_users,
    active_users / cohort_size AS retention_rate
FROM (SELECT *, unnest(range(cohort, 7)) AS week FROM users)
GROUP BY cohort, week
