SELECT * FROM $least_games WHERE home_team_id <> visitor_team_id AND home_team_wins IN (0, 1)
