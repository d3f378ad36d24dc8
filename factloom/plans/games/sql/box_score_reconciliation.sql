SELECT
    coalesce(game.game_id, detail.game_id) AS game_id,
    pts_home,
    pts_away,
    (sum(pts) FILTER (team_id = home_team_id))::BIGINT AS box_home,
    (sum(pts) FILTER (team_id = visitor_team_id))::BIGINT AS box_away,
    CASE
        WHEN count(game.game_id) = 0 THEN 'no_game'
        WHEN count(detail.game_id) = 0 THEN 'no_details'
        WHEN pts_home IS NULL OR pts_away IS NULL THEN 'unscored'
        WHEN box_home = pts_home AND box_away = pts_away THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM $least_games AS game
FULL JOIN $least_details AS detail ON game.game_id = detail.game_id
GROUP BY 1, 2, 3
