SELECT
    player_id,
    row_number() OVER (PARTITION BY player_id ORDER BY num_games DESC, teammate_id)::INT AS teammate_rank,
    teammate_id,
    num_games
FROM $teammates
QUALIFY teammate_rank <= 3
