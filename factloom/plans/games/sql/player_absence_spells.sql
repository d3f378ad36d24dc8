WITH numbered AS (
    SELECT
        player_id,
        game_date_est,
        regexp_matches(comment_text, 'DNP|DND|NWT') IS TRUE AS absent,
        count(*) FILTER (NOT absent) OVER career AS games_played,
        row_number() OVER career = count(*) OVER (PARTITION BY player_id) AS is_last
    FROM $game_details_enriched
    WINDOW career AS (PARTITION BY player_id ORDER BY game_date_est, game_id, team_id)
)
SELECT
    player_id,
    row_number() OVER (PARTITION BY player_id ORDER BY games_played)::INT AS spell_number,
    min(game_date_est) AS first_date,
    max(game_date_est) AS last_date,
    count(*) AS num_games,
    bool_or(is_last) AS is_open
FROM numbered
WHERE absent
GROUP BY player_id, games_played
