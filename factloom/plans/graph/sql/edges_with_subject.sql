SELECT edge.* RENAME (properties AS edge_properties), vertex.properties AS subject_properties
FROM $all_edges AS edge
JOIN $all_vertices AS vertex ON (identifier, type) = (subject_identifier, subject_type)
