WITH audience AS (
    SELECT host, user_id, count(*) OVER (PARTITION BY host) AS size
    FROM (SELECT DISTINCT host, user_id FROM web_events WHERE user_id IS NOT NULL)
)
SELECT
    a.host AS subject_host,
    b.host AS object_host,
    count(*) AS shared_users,
    shared_users / (a.size + b.size - shared_users) AS jaccard
FROM audience AS a
JOIN audience AS b ON a.user_id = b.user_id AND a.host > b.host
GROUP BY a.host, b.host, a.size, b.size
HAVING shared_users >= 3
