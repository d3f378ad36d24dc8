SELECT
    subject_id::TEXT AS subject_identifier,
    'player' AS subject_type,
    object_id::TEXT AS object_identifier,
    'player' AS object_type,
    edge_type,
    to_json(struct_pack(num_games, subject_points, object_points))::TEXT AS properties
FROM $pair_totals
