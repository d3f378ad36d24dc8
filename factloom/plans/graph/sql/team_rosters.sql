SELECT
    identifier AS team_identifier,
    team.properties AS team_properties,
    subject_identifier AS player_identifier,
    edge.properties AS edge_properties
FROM $team_vertices_load AS team
JOIN $plays_on_edges_load AS edge ON identifier = object_identifier
