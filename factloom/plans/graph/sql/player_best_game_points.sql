SELECT named.player_name, max(pts) AS max_points_in_a_game
FROM $appearances
JOIN $player_names AS named USING (player_id)
GROUP BY ALL
ORDER BY max_points_in_a_game DESC NULLS FIRST
