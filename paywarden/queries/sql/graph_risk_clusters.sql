WITH members AS (
    SELECT component_id, count(*) AS node_count,
           count(*) FILTER (node_type = 'Customer') AS customer_count,
           count(*) FILTER (node_type = 'Account') AS account_count,
           count(*) FILTER (node_type = 'Merchant') AS merchant_count,
           count(*) FILTER (watchlist_flag = 1) AS listed,
           count(*) FILTER (node_risk_band IN ('High', 'Critical')) AS risky,
           coalesce(max(round(node_risk_score * 100)), 0) AS highest,
           coalesce(sum(round(node_risk_score * 100)), 0) AS summed,
           greatest(count(node_type), 1) AS known
    FROM graph_components LEFT JOIN graph_nodes USING (node_id)
    GROUP BY ALL
), links AS (
    SELECT component_id, count(*) AS edges, sum(round(total_amount * 100)) AS cents
    FROM graph_edges JOIN graph_components ON node_id = target_node_id
    GROUP BY ALL
), leaders AS (
    SELECT component_id, string_agg(node_id, '; ' ORDER BY position) AS ids FROM cluster_top_nodes GROUP BY ALL
)
SELECT printf('GRAPH-CLUSTER-%05d', row_number() OVER (ORDER BY component_id)) AS cluster_id,
       component_id, node_count, coalesce(edges, 0) AS edge_count, customer_count, account_count, merchant_count,
       listed AS watchlist_node_count, risky AS high_risk_node_count, highest / 100 AS max_node_risk_score,
       round(summed / known) / 100 AS average_node_risk_score, coalesce(cents, 0) / 100 AS total_edge_amount,
       round(least((45 * highest * known + 20 * summed) / (100 * known)
                   + 600 * least(listed, 5) + 200 * least(risky, 10) + 20 * least(node_count, 50), 10000)) / 100
           AS cluster_risk_score,
       CASE WHEN cluster_risk_score >= 80 THEN 'Critical' WHEN cluster_risk_score >= 60 THEN 'High'
            WHEN cluster_risk_score >= 35 THEN 'Medium' ELSE 'Low' END AS cluster_risk_band,
       coalesce(ids, '') AS top_priority_nodes
FROM members LEFT JOIN links USING (component_id) LEFT JOIN leaders USING (component_id)
