SELECT type_filter, minimum_score,
       row_number() OVER (list ORDER BY graph_priority_score DESC, total_degree DESC, node_risk_score DESC, node_id)
           AS position,
       centrality_case_id, node_id, node_type, node_label, node_risk_band, node_risk_score, total_degree,
       graph_priority_score,
       count(*) OVER list AS entity_count,
       max(graph_priority_score) OVER list AS max_graph_priority_score,
       round(100 * sum(total_degree) OVER list / count(*) OVER list) / 100 AS average_total_degree
FROM high_centrality_entities
JOIN (VALUES ('All'), ('Customer'), ('Account'), ('Merchant')) kinds(type_filter) ON type_filter IN ('All', node_type)
JOIN (VALUES (0), (35)) levels(minimum_score) ON graph_priority_score >= minimum_score
WINDOW list AS (PARTITION BY type_filter, minimum_score)
