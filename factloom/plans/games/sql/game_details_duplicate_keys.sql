SELECT game_id, team_id, player_id, count(*) AS num_rows, count(DISTINCT game_details) AS num_versions
FROM game_details
GROUP BY ALL
HAVING num_rows > 1
