SELECT node_id, node_risk_score, total_degree, component_id
FROM graph_components JOIN graph_degree_centrality USING (node_id) LEFT JOIN graph_nodes USING (node_id)
