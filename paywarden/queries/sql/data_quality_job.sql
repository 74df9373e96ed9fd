WITH failures (number, failure_count) AS (
    SELECT check_id[3:]::INT, sum(row_count) FROM orphan_references GROUP BY 1
    UNION ALL
    SELECT CASE table_name WHEN 'customers' THEN 2 WHEN 'merchants' THEN 3 WHEN 'accounts' THEN 4
                WHEN 'bank_transactions' THEN 5 ELSE 20 END, count(*)
    FROM repeated_keys GROUP BY 1
    UNION ALL SELECT 1, count(*) FROM customers WHERE nullif(customer_id, '') IS NULL
    UNION ALL SELECT 16, count(*) FROM account_transfers WHERE source_account_id = destination_account_id
    UNION ALL SELECT 18, count(*) FROM reconciliation_file_a WHERE amount < 0
    UNION ALL SELECT 19, count(*) FROM reconciliation_file_b WHERE amount < 0
    UNION ALL
    SELECT unnest([6, 7, 8, 9, 21, 22]), unnest([
        count(*) - count(transaction_id || customer_id || account_id || merchant_id || amount || transaction_timestamp),
        count(*) FILTER (amount < 0),
        count(*) FILTER (currency NOT IN ('GBP', 'EUR', 'USD')),
        count(*) FILTER (status NOT IN ('Completed', 'Pending', 'Failed', 'Reversed')),
        count(*) FILTER (suspicious_label NOT BETWEEN 0 AND 1),
        count(*) FILTER (list_min(flags) < 0 OR list_max(flags) > 1)
    ])
    FROM (SELECT *, list_value(*COLUMNS('_flag$')) AS flags FROM bank_transactions)
)
SELECT printf('DQ%03d', number) AS check_id,
       CASE WHEN number = 20 THEN 'Warning' WHEN number IN (8, 9, 16, 17, 21, 22, 23) THEN 'High' ELSE 'Critical' END
           AS severity,
       coalesce(failures.failure_count, 0)::BIGINT AS failure_count,
       CASE WHEN coalesce(failures.failure_count, 0) = 0 THEN 'PASS' WHEN number = 20 THEN 'WARN' ELSE 'FAIL' END
           AS status
FROM range(1, 25) checks (number) LEFT JOIN failures USING (number)
