SELECT *, round(least(0.60 * node_risk_score + 20 * degree_centrality + 200 * pagerank_score, 100), 2)
           AS graph_priority_score
FROM graph_nodes JOIN graph_degree_centrality USING (node_id) JOIN graph_pagerank USING (node_id)
