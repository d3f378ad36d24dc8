WITH listed AS $appearances
SELECT
    own.player_id,
    other.player_id AS opponent_id,
    named.player_name,
    count(*) AS num_games,
    sum(own.pts)::BIGINT AS player_points,
    sum(other.pts)::BIGINT AS opponent_points
FROM listed AS own
JOIN $player_names AS named USING (player_id)
JOIN listed AS other USING (game_id)
WHERE own.player_id <> other.player_id AND (own.team_abbreviation = other.team_abbreviation) IS NOT TRUE
GROUP BY ALL
