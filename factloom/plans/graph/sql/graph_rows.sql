SELECT 'edges' AS table_name, * RENAME (subject_identifier AS identifier, subject_type AS type) FROM $all_edges
UNION ALL BY NAME
SELECT 'vertices' AS table_name, * FROM $all_vertices
