SELECT
    dim_game_date,
    team_id AS dim_team_id,
    player_id AS dim_player_id,
    if(dim_game_date IS NULL OR team_id IS NULL OR player_id IS NULL, 'null_key', 'duplicate_key') AS violation,
    count(DISTINCT game_id) AS num_rows
FROM game_details
JOIN (SELECT game_id, min(game_date_est) AS dim_game_date FROM games GROUP BY ALL) USING (game_id)
GROUP BY ALL
HAVING num_rows > 1 OR violation = 'null_key'
