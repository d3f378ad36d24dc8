SELECT
    game_id::TEXT AS identifier,
    'game' AS type,
    to_json(
        struct_pack(pts_home, pts_away, winning_team := if(home_team_wins = 1, team_id_home, team_id_away))
    )::TEXT AS properties
FROM $least_games
