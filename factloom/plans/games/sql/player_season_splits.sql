WITH placed AS (
    SELECT *, CASE team_id = home_team_id WHEN true THEN 'home' WHEN false THEN 'away' ELSE 'unknown' END AS place
    FROM $game_details_enriched
)
SELECT
    player_id,
    season,
    coalesce(place, 'all') AS venue,
    count(*) AS num_games,
    count(pts) AS games_played,
    sum(pts)::BIGINT AS total_points,
    avg(pts) AS points_per_game,
    sum(fgm) / nullif(sum(fga), 0) AS field_goal_rate
FROM placed
GROUP BY player_id, season, ROLLUP (place)
