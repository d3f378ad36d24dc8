SELECT DISTINCT ON (game_id, team_id, player_id) *
FROM game_details
WHERE game_id IS NOT NULL AND team_id IS NOT NULL AND player_id IS NOT NULL
ORDER BY ALL NULLS LAST
