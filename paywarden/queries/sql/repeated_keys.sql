SELECT * FROM (
    SELECT 'customers' AS table_name, customer_id AS key_value,
           count(*) AS row_count, count(DISTINCT t) AS version_count
    FROM customers t GROUP BY 2
    UNION ALL SELECT 'merchants', merchant_id, count(*), count(DISTINCT t) FROM merchants t GROUP BY 2
    UNION ALL SELECT 'accounts', account_id, count(*), count(DISTINCT t) FROM accounts t GROUP BY 2
    UNION ALL
    SELECT 'bank_transactions', transaction_id, count(*), count(DISTINCT t) FROM bank_transactions t GROUP BY 2
    UNION ALL
    SELECT 'reconciliation_file_b', transaction_id, count(*), count(DISTINCT t) FROM reconciliation_file_b t GROUP BY 2
)
WHERE row_count > 1
