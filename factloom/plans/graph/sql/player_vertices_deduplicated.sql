WITH listed AS $appearances
FROM (WITH game_details AS (FROM listed) FROM $player_vertices_load)
