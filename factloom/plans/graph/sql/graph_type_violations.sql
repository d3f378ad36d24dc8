WITH offered AS (
    SELECT 'staged_vertices' AS table_name, 'vertex_type' AS column_name, vertex_type AS bad_value
    FROM staged_vertices
    UNION ALL SELECT 'staged_edges', 'subject_type', subject_type FROM staged_edges
    UNION ALL SELECT 'staged_edges', 'object_type', object_type FROM staged_edges
    UNION ALL SELECT 'staged_edges', 'edge_type', edge_type FROM staged_edges
)
SELECT *, count(*) AS num_rows
FROM offered
WHERE if(
    column_name = 'edge_type',
    bad_value IN ('plays_against', 'shares_team', 'plays_in', 'plays_on'),
    bad_value IN ('player', 'team', 'game')
) IS NOT TRUE
GROUP BY ALL
