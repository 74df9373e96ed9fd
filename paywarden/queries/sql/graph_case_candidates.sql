SELECT case_source_type, source_record_id,
       CASE WHEN risk_score >= 80 THEN 'P1' WHEN risk_score >= 60 THEN 'P2' ELSE 'P3' END AS case_priority,
       CASE WHEN node_type = 'Customer' THEN node_id ELSE '' END AS customer_id, '' AS transaction_id,
       CASE WHEN node_type = 'Account' THEN node_id ELSE '' END AS account_id,
       CASE WHEN node_type = 'Merchant' THEN node_id ELSE '' END AS merchant_id,
       amount, risk_score, risk_band, main_trigger, 0 AS case_age_days
FROM (
    SELECT 'Graph Entity Risk' AS case_source_type, centrality_case_id AS source_record_id, node_type, node_id,
           total_transaction_amount AS amount, graph_priority_score AS risk_score, node_risk_band AS risk_band,
           'Graph Centrality' AS main_trigger
    FROM high_centrality_entities
    UNION ALL
    SELECT 'Graph Risk Cluster', cluster_id, NULL, NULL, total_edge_amount, cluster_risk_score, cluster_risk_band,
           'Graph Cluster Risk'
    FROM graph_risk_clusters
)
WHERE risk_score >= 35
