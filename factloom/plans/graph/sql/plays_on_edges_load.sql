SELECT
    player_id::TEXT AS subject_identifier,
    'player' AS subject_type,
    team_id::TEXT AS object_identifier,
    'team' AS object_type,
    'plays_on' AS edge_type,
    to_json({num_games: count(DISTINCT game_id)})::TEXT AS properties
FROM game_details
WHERE player_id IS NOT NULL AND team_id IS NOT NULL
GROUP BY player_id, team_id
