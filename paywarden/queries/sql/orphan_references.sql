SELECT check_id, missing_id, count(*) AS row_count
FROM (
    SELECT 'DQ010' AS check_id, customer_id AS missing_id FROM bank_transactions ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'DQ011', account_id FROM bank_transactions ANTI JOIN accounts USING (account_id)
    UNION ALL SELECT 'DQ012', merchant_id FROM bank_transactions ANTI JOIN merchants USING (merchant_id)
    UNION ALL SELECT 'DQ013', customer_id FROM accounts ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'DQ014', source_account_id FROM account_transfers ANTI JOIN accounts ON source_account_id = account_id
    UNION ALL
    SELECT 'DQ015', destination_account_id
    FROM account_transfers ANTI JOIN accounts ON destination_account_id = account_id
    UNION ALL
    SELECT 'DQ017', entity_id
    FROM watchlist ANTI JOIN customers ON entity_id = customer_id ANTI JOIN merchants ON entity_id = merchant_id
)
GROUP BY ALL
