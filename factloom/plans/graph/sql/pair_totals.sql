WITH listed AS $appearances
SELECT
    higher.player_id AS subject_id,
    lower.player_id AS object_id,
    if(higher.team_abbreviation = lower.team_abbreviation, 'shares_team', 'plays_against') AS edge_type,
    count(*) AS num_games,
    sum(higher.pts)::BIGINT AS subject_points,
    sum(lower.pts)::BIGINT AS object_points
FROM listed AS higher
JOIN listed AS lower USING (game_id)
WHERE higher.player_id > lower.player_id
GROUP BY ALL
