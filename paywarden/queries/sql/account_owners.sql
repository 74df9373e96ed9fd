SELECT account_id, min(customer_id) AS owner_id FROM accounts GROUP BY ALL HAVING owner_id IS NOT NULL
