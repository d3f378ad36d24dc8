SELECT detail.*, game_date_est, season, home_team_id, visitor_team_id
FROM $least_details AS detail
JOIN $least_games USING (game_id)
WHERE game_date_est IS NOT NULL
