SELECT
    player_id::TEXT AS identifier,
    'player' AS type,
    to_json({
        player_name: max(player_name),
        number_of_games: count(*),
        total_points: sum(pts)::BIGINT,
        teams: list(DISTINCT team_id ORDER BY team_id NULLS LAST)
    })::TEXT AS properties
FROM game_details
WHERE player_id IS NOT NULL
GROUP BY player_id
