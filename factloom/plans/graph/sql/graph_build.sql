SELECT 'vertices' AS table_name, type, count(*) AS num_rows FROM $all_vertices GROUP BY type
UNION ALL
SELECT 'edges', edge_type, count(*) FROM $all_edges GROUP BY edge_type
