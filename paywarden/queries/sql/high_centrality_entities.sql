SELECT printf('CENTRALITY-%06d', row_number() OVER (
           ORDER BY graph_priority_score DESC, total_degree DESC, node_risk_score DESC, node_id
       )) AS centrality_case_id,
       node_id, node_type, node_label, node_risk_score, node_risk_band, total_transaction_amount,
       total_degree, graph_priority_score
FROM prioritised_nodes
WHERE total_degree >= (SELECT round(quantile_cont(total_degree, 0.95), 6) FROM prioritised_nodes)
   OR graph_priority_score >= (SELECT round(quantile_cont(graph_priority_score, 0.95), 6) FROM prioritised_nodes)
   OR node_risk_band IN ('High', 'Critical')
