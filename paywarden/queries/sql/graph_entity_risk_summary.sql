SELECT node_type, node_risk_band, count(*) AS entity_count,
       round(sum(round(node_risk_score * 100)) / count(*)) / 100 AS average_node_risk_score,
       round(100 * sum(total_degree) / count(*)) / 100 AS average_total_degree,
       count(*) FILTER (watchlist_flag = 1) AS watchlist_entity_count
FROM graph_nodes JOIN graph_degree_centrality USING (node_id)
GROUP BY ALL
