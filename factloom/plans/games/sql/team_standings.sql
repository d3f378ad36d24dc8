WITH results AS (
    SELECT
        season,
        unnest([home_team_id, visitor_team_id]) AS team_id,
        unnest([home_team_wins, 1 - home_team_wins]) AS won,
        unnest([1, -1]) * (pts_home::BIGINT - pts_away) AS margin
    FROM $decided_games
    WHERE season IS NOT NULL
)
SELECT
    season,
    team_id,
    nickname,
    sum(won)::BIGINT AS wins,
    sum(1 - won)::BIGINT AS losses,
    sum(won) / count(*) AS win_rate,
    coalesce(sum(margin), 0)::BIGINT AS point_margin,
    rank() OVER (PARTITION BY season ORDER BY win_rate DESC)::INT AS season_rank
FROM results
LEFT JOIN $least_teams USING (team_id)
GROUP BY season, team_id, nickname
