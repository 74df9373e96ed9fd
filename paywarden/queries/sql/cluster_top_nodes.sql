SELECT component_id,
       row_number() OVER (
           PARTITION BY component_id ORDER BY graph_priority_score DESC, node_risk_score DESC, node_id
       ) AS position,
       node_id, node_type, node_risk_score, graph_priority_score
FROM prioritised_nodes JOIN graph_components USING (node_id)
QUALIFY position <= 10
