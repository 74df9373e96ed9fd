WITH pairs AS (
    SELECT DISTINCT source_node_id, target_node_id FROM graph_edges
), ends AS (
    SELECT source_node_id AS node_id, target_node_id AS neighbour, 'out' AS side FROM pairs
    UNION ALL SELECT target_node_id, source_node_id, 'in' FROM pairs
)
SELECT node_id, count(*) FILTER (side = 'in') AS in_degree, count(*) FILTER (side = 'out') AS out_degree,
       count(side) AS total_degree,
       CASE WHEN count(*) OVER () = 1 THEN 1
            ELSE (count(DISTINCT nullif(neighbour, node_id)) + count(*) FILTER (neighbour = node_id))
                 / (count(*) OVER () - 1) END AS degree_centrality
FROM graph_vertices LEFT JOIN ends USING (node_id)
GROUP BY node_id
