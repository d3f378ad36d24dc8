SELECT player_id, max(player_name) AS player_name FROM game_details GROUP BY ALL
