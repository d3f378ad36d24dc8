WITH link AS $teammates,
degrees AS (SELECT player_id, count(*) AS degree FROM link GROUP BY ALL),
closed AS (
    SELECT a.player_id, count(*) AS triangles
    FROM link AS a
    JOIN link AS b ON a.player_id = b.player_id AND a.teammate_id < b.teammate_id
    JOIN link AS c ON c.player_id = a.teammate_id AND c.teammate_id = b.teammate_id
    GROUP BY ALL
)
SELECT
    player_id,
    coalesce(degree, 0) AS num_teammates,
    coalesce(triangles, 0) AS num_triangles,
    coalesce(triangles / (degree * (degree - 1) / 2), 0) AS clustering
FROM (SELECT DISTINCT player_id FROM $appearances)
LEFT JOIN degrees USING (player_id)
LEFT JOIN closed USING (player_id)
