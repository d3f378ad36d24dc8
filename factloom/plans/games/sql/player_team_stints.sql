WITH moves AS (
    SELECT
        player_id,
        team_id,
        game_date_est,
        row_number() OVER career AS game_number,
        count(*) OVER (PARTITION BY player_id) AS career_games
    FROM $game_details_enriched
    WINDOW career AS (PARTITION BY player_id ORDER BY game_date_est, game_id, team_id)
    QUALIFY team_id IS DISTINCT FROM lag(team_id) OVER career
)
SELECT
    player_id,
    (row_number() OVER stints)::INT AS stint_number,
    team_id,
    game_date_est AS valid_from,
    lead(game_date_est) OVER stints AS valid_to,
    coalesce(lead(game_number) OVER stints, career_games + 1) - game_number AS num_games
FROM moves
WINDOW stints AS (PARTITION BY player_id ORDER BY game_number)
