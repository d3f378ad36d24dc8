SELECT
    player_id::TEXT AS subject_identifier,
    'player' AS subject_type,
    game_id::TEXT AS object_identifier,
    'game' AS object_type,
    'plays_in' AS edge_type,
    to_json(struct_pack(start_position, pts, team_id, team_abbreviation))::TEXT AS properties
FROM $appearances
