SELECT
    team_id::TEXT AS identifier,
    'team' AS type,
    to_json(struct_pack(abbreviation, nickname, city, arena, year_founded := yearfounded))::TEXT AS properties
FROM $least_teams
