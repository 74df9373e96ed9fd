SELECT edge_type, count(*) AS edge_count, sum(round(total_amount * 100)) / 100 AS total_amount,
       round(sum(round(edge_risk_score * 100)) / count(*)) / 100 AS average_edge_risk_score,
       max(edge_risk_score) AS max_edge_risk_score
FROM graph_edges
GROUP BY ALL
