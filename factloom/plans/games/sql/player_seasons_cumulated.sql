WITH totals AS (
    SELECT player_id, season, count(*) AS num_games, sum(pts)::BIGINT AS total_points
    FROM $game_details_enriched
    WHERE season IS NOT NULL
    GROUP BY ALL
)
SELECT
    player_id,
    snapshot_season,
    list(struct_pack(season, num_games, total_points) ORDER BY season DESC) AS seasons,
    snapshot_season - max(season) AS seasons_idle
FROM totals
JOIN (SELECT DISTINCT season AS snapshot_season FROM totals) ON season <= snapshot_season
GROUP BY player_id, snapshot_season
