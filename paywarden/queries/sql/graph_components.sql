WITH RECURSIVE neighbours (one, other) AS MATERIALIZED (
    SELECT source_node_id, target_node_id FROM graph_edges
    UNION SELECT target_node_id, source_node_id FROM graph_edges
    UNION SELECT node_id, node_id FROM graph_vertices
), labels (node_id, component_id, changing) AS (
    SELECT node_id, node_id, true FROM graph_vertices
    UNION ALL
    SELECT one, min(component_id), bool_or(min(component_id) <> min(component_id) FILTER (one = other)) OVER ()
    FROM neighbours JOIN labels ON node_id = other
    WHERE changing
    GROUP BY one
)
SELECT node_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels WHERE NOT changing
