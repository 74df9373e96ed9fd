WITH RECURSIVE pairs (one, other) AS (
    SELECT customer_id, customer_id FROM customers
    UNION SELECT customer_id, account_id FROM accounts
    UNION SELECT source_account_id, destination_account_id FROM account_transfers
), neighbours (one, other) AS MATERIALIZED (
    SELECT DISTINCT *
    FROM (SELECT unnest([one, one, other, other]) AS a, unnest([one, other, one, other]) AS b FROM pairs)
    WHERE a IS NOT NULL AND b IS NOT NULL
), labels (node_id, component_id, changing) AS (
    SELECT DISTINCT one, one, true FROM neighbours
    UNION ALL
    SELECT one, min(component_id), bool_or(min(component_id) <> min(component_id) FILTER (one = other)) OVER ()
    FROM neighbours JOIN labels ON node_id = other
    WHERE changing
    GROUP BY one
)
SELECT node_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels WHERE NOT changing
