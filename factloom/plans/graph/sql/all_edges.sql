$plays_in_edges_load UNION ALL $player_pair_edges_load
