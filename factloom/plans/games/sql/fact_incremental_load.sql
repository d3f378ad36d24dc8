SELECT
    season AS dim_season,
    count(*) AS num_rows,
    count(DISTINCT game_id) AS num_games,
    count(DISTINCT player_id) AS num_players,
    sum(pts)::BIGINT AS total_points
FROM $game_details_enriched
GROUP BY season
