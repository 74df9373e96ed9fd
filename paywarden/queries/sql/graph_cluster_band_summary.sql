SELECT cluster_risk_band, count(*) AS cluster_count,
       round(sum(round(cluster_risk_score * 100)) / count(*)) / 100 AS average_cluster_risk_score,
       sum(node_count)::BIGINT AS total_nodes, sum(edge_count)::BIGINT AS total_edges,
       sum(watchlist_node_count)::BIGINT AS total_watchlist_nodes,
       sum(round(total_edge_amount * 100)) / 100 AS total_edge_amount
FROM graph_risk_clusters
GROUP BY ALL
