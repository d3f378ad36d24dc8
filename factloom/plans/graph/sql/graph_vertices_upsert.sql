WITH applied AS (
    SELECT vertex_identifier AS identifier, vertex_type AS type, properties_json, true AS is_applied
    FROM (SELECT DISTINCT * FROM staged_vertices)
    WHERE vertex_identifier IS NOT NULL
        AND vertex_type IN ('player', 'team', 'game')
        AND (properties_json IS NULL OR try(json_type(properties_json)) = 'OBJECT')
    QUALIFY count(*) OVER (PARTITION BY vertex_identifier, vertex_type) = 1
)
SELECT
    identifier,
    type,
    if(is_applied, properties_json, loaded.properties) AS properties,
    CASE WHEN is_applied IS NULL THEN 'kept' WHEN loaded.properties IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM $all_vertices AS loaded
FULL JOIN applied USING (identifier, type)
