$game_vertices_load UNION ALL $player_vertices_load UNION ALL $team_vertices_load
