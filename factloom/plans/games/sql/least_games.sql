SELECT DISTINCT ON (game_id) * FROM games WHERE game_id IS NOT NULL ORDER BY ALL NULLS LAST
