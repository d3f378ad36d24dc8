WITH edges AS ($all_edges UNION ALL $plays_on_edges_load),
ends AS (
    SELECT subject_identifier AS identifier, subject_type AS type, edge_type FROM edges
    UNION ALL
    SELECT object_identifier, object_type, edge_type FROM edges
)
SELECT
    identifier,
    type,
    count(*) FILTER (edge_type = 'plays_in') AS num_plays_in,
    count(*) FILTER (edge_type = 'plays_on') AS num_plays_on,
    count(*) FILTER (edge_type = 'shares_team') AS num_shares_team,
    count(*) FILTER (edge_type = 'plays_against') AS num_plays_against,
    CASE
        WHEN count(properties) = 0 THEN 'missing_vertex'
        WHEN count(edge_type) = 0 THEN 'isolated'
        ELSE 'ok'
    END AS status
FROM $all_vertices
FULL JOIN ends USING (identifier, type)
GROUP BY identifier, type
