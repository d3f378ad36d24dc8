WITH vertex AS $all_vertices
SELECT
    edge.*,
    CASE
        WHEN list_count([subject_identifier, subject_type, object_identifier, object_type, edge_type]) < 5
            THEN 'null_key'
        WHEN NOT list_has_all(['player', 'team', 'game'], [subject_type, object_type])
            OR edge_type NOT IN ('plays_against', 'shares_team', 'plays_in', 'plays_on')
            THEN 'bad_type'
        WHEN properties_json IS NOT NULL AND try(json_type(properties_json)) IS DISTINCT FROM 'OBJECT'
            THEN 'bad_json'
        WHEN count(*) OVER same_key > 1 THEN 'duplicate_key'
        WHEN source.type IS NULL THEN 'missing_subject'
        WHEN target.type IS NULL THEN 'missing_object'
        ELSE 'ok'
    END AS verdict
FROM (SELECT DISTINCT * FROM staged_edges) AS edge
LEFT JOIN vertex AS source ON source.identifier = subject_identifier AND source.type = subject_type
LEFT JOIN vertex AS target ON target.identifier = object_identifier AND target.type = object_type
WINDOW same_key AS (PARTITION BY subject_identifier, subject_type, object_identifier, object_type, edge_type)
