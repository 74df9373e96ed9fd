FROM daily_transaction_summary WHERE transaction_date BETWEEN DATE '2025-06-03' AND DATE '2025-06-30'
