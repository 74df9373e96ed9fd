SELECT * FROM daily_transaction_summary
