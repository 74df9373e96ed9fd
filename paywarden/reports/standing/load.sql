-- loaded_rows: How many rows each source table holds.
SELECT 'bank_transactions' AS table_name, count(*) AS row_count FROM bank_transactions
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'merchants', count(*) FROM merchants
UNION ALL SELECT 'watchlist', count(*) FROM watchlist
UNION ALL SELECT 'account_transfers', count(*) FROM account_transfers
UNION ALL SELECT 'reconciliation_file_a', count(*) FROM reconciliation_file_a
UNION ALL SELECT 'reconciliation_file_b', count(*) FROM reconciliation_file_b
ORDER BY table_name;

-- label_counts: How the booking system labelled the transactions.
SELECT suspicious_label, count(*) AS transaction_count FROM bank_transactions GROUP BY ALL ORDER BY ALL NULLS LAST;

-- daily_figures: Volume, value and hits for each day.
SELECT * FROM vw_daily_transaction_summary ORDER BY transaction_date NULLS LAST;

-- largest_labelled: The 20 largest transactions labelled suspicious.
SELECT * FROM vw_transaction_enriched WHERE suspicious_label = 1 ORDER BY amount DESC, transaction_id LIMIT 20;

-- largest_with_listed_party: The 20 largest transactions with a party on the watchlist.
SELECT * FROM vw_transaction_enriched WHERE watchlist_match_flag = 1 ORDER BY amount DESC, transaction_id LIMIT 20;

-- ledger_control_totals: Rows and money in each reconciliation file.
SELECT * FROM vw_reconciliation_overview ORDER BY file_name;
