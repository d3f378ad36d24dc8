SELECT
    row_number() OVER (ORDER BY pts DESC, game_date_est, game_id, team_id, player_id)::INT AS place,
    game_id,
    game_date_est AS game_date,
    team_id,
    player_id,
    player_name,
    pts
FROM $game_details_enriched
WHERE pts IS NOT NULL
QUALIFY place <= 100
