WITH RECURSIVE shares AS MATERIALIZED (
    SELECT source_node_id, target_node_id, total_amount / sum(total_amount) OVER (PARTITION BY source_node_id) AS share
    FROM graph_edges
    WHERE total_amount > 0
), iterations (iteration, node_id, n, score, moved) AS (
    SELECT 0, node_id, count(*) OVER (), 1 / count(*) OVER (), 'Infinity'::DOUBLE FROM graph_vertices
    UNION ALL
    SELECT iteration + 1, node_id, n, next_score, sum(abs(next_score - score)) OVER ()
    FROM (
        SELECT state.*, 0.15 / n + 0.85 * (coalesce(received, 0) + sum(
                   CASE WHEN node_id IN (SELECT source_node_id FROM shares) THEN 0 ELSE score END
               ) OVER () / n) AS next_score
        FROM iterations state LEFT JOIN (
            SELECT target_node_id AS node_id, sum(score * share) AS received
            FROM shares JOIN iterations ON node_id = source_node_id
            GROUP BY 1
        ) USING (node_id)
    )
    WHERE moved >= n * 0.000001 AND iteration < 100
)
SELECT node_id, score AS pagerank_score FROM iterations QUALIFY iteration = max(iteration) OVER ()
