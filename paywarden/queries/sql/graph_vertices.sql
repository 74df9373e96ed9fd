SELECT node_id FROM graph_nodes
UNION SELECT source_node_id FROM graph_edges
UNION SELECT target_node_id FROM graph_edges
