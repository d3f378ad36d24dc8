SELECT
    game_id AS dim_game_id,
    game_date_est AS dim_game_date,
    season AS dim_season,
    COLUMNS('^(team_id|player_id|player_name|start_position)') AS 'dim_\1',
    team_id = home_team_id AS dim_is_playing_at_home,
    (comment_text LIKE '%DNP%') IS TRUE AS dim_did_not_played,
    (comment_text LIKE '%DND%') IS TRUE AS dim_did_not_dressed,
    (comment_text LIKE '%NWT%') IS TRUE AS dim_not_with_team,
    CASE WHEN len(clock) <= 2 AND list_bool_and([regexp_full_match(part, '[0-9]+(\.[0-9]+)?') FOR part IN clock])
        THEN clock[1]::DOUBLE + coalesce(clock[2]::DOUBLE, 0) / 60
    END::FLOAT AS m_minutes,
    COLUMNS('^(fg3?[ma]|ft[ma]|[od]?reb|ast|stl|blk|turnovers|pf|pts|plus_minus)') AS 'm_\1'
FROM (SELECT *, string_split(trim(min_played, ' '), ':') AS clock FROM $game_details_enriched)
