SELECT edge_type, count(*) AS num_rows FROM ($all_edges UNION ALL $plays_on_edges_load) GROUP BY ALL
