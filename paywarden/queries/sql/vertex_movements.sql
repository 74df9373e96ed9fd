WITH differing AS (
    SELECT source_node_id, target_node_id
    FROM (FROM graph_edges UNION ALL FROM graph_edges_after_feed)
    GROUP BY edge_type, source_node_id, target_node_id, edge_count, total_amount
    HAVING count(*) = 1
)
SELECT node_id,
       CASE WHEN earlier.node_id IS NULL THEN 'new' WHEN later.node_id IS NULL THEN 'gone'
            WHEN node_id IN (SELECT unnest([source_node_id, target_node_id]) FROM differing) THEN 'changed'
            ELSE 'same' END AS vertex_change,
       earlier.node_risk_score AS previous_node_risk_score, earlier.total_degree AS previous_total_degree,
       earlier.component_id AS previous_component_id, later.node_risk_score, later.total_degree, later.component_id
FROM vertex_measures earlier FULL JOIN vertex_measures_after_feed later USING (node_id)
