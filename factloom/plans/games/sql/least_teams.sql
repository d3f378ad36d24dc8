SELECT DISTINCT ON (team_id) * FROM teams WHERE team_id IS NOT NULL ORDER BY ALL NULLS LAST
