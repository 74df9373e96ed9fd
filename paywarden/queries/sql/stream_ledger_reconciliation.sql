SELECT transaction_id, a_record_count, b_record_count, amount_difference, break_type, severity, reconciliation_status
FROM ledger_reconciliation_job
