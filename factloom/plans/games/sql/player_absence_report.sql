SELECT
    player_name,
    count(*) AS num_games,
    count(*) FILTER (comment_text LIKE '%DNP%') AS num_games_missed,
    sum(pts)::BIGINT AS total_points,
    avg(((comment_text LIKE '%DNP%') IS TRUE)::INT) AS pct_games_missed
FROM $game_details_enriched
GROUP BY player_name
ORDER BY pct_games_missed DESC
