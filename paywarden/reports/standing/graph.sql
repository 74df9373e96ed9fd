-- entity_bands: Entities, risk and connectedness per type and risk band.
SELECT * FROM vw_graph_entity_risk_summary ORDER BY average_node_risk_score DESC, node_type;

-- leading_entities: The 25 central entities with the highest priority score.
SELECT * FROM graph_high_centrality_entities ORDER BY length(centrality_case_id), centrality_case_id LIMIT 25;

-- edge_types: Number, value and risk of the links of each type.
SELECT * FROM vw_graph_edge_summary ORDER BY edge_count DESC, edge_type;

-- cluster_bands: Clusters, entities and money in each cluster risk band.
SELECT * FROM vw_graph_cluster_summary ORDER BY average_cluster_risk_score DESC;

-- riskiest_clusters: The 25 clusters with the highest risk score.
SELECT * FROM graph_risk_clusters ORDER BY cluster_risk_score DESC, node_count DESC, component_id LIMIT 25;

-- transfer_patterns: Every transfer pattern in the order of its number, which puts the riskiest first.
SELECT * FROM graph_suspicious_transfer_patterns ORDER BY length(pattern_id), pattern_id;

-- pairs_paying_each_other: Every pair of accounts with transfers in both directions.
SELECT * FROM graph_suspicious_transfer_patterns
WHERE pattern_type = 'RECIPROCAL_TRANSFERS'
ORDER BY length(pattern_id), pattern_id;

-- paying_hubs: Every account that pays out unusually often or much.
SELECT * EXCEPT (destination_account_id, destination_customer_id) FROM graph_suspicious_transfer_patterns
WHERE pattern_type = 'HIGH_OUTBOUND_TRANSFER_HUB'
ORDER BY length(pattern_id), pattern_id;

-- collecting_hubs: Every account that collects from unusually many senders, or unusually much.
SELECT * EXCEPT (source_account_id, source_customer_id) FROM graph_suspicious_transfer_patterns
WHERE pattern_type = 'HIGH_INBOUND_COLLECTION_HUB'
ORDER BY length(pattern_id), pattern_id;
