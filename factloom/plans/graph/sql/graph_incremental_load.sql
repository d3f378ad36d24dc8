WITH new_games AS (SELECT game_id FROM $least_games QUALIFY season = max(season) OVER ()),
earlier_games AS (FROM games ANTI JOIN new_games USING (game_id)),
earlier_details AS (FROM game_details ANTI JOIN new_games USING (game_id)),
earlier AS (WITH games AS (FROM earlier_games), game_details AS (FROM earlier_details) FROM $graph_rows)
SELECT whole.*, if(earlier.properties IS NULL, 'inserted', 'updated') AS action
FROM $graph_rows AS whole
LEFT JOIN earlier
    ON whole.identifier = earlier.identifier
    AND whole.type = earlier.type
    AND whole.object_identifier IS NOT DISTINCT FROM earlier.object_identifier
    AND whole.edge_type IS NOT DISTINCT FROM earlier.edge_type
WHERE whole.properties IS DISTINCT FROM earlier.properties
