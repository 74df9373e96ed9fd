SELECT primary_break_category, severity, reconciliation_status, count(*) AS record_count,
       coalesce(sum(round(abs(amount_difference) * 100)), 0) / 100 AS total_absolute_amount_difference,
       round(100 * sum(case_age_days) / count(*)) / 100 AS average_case_age_days
FROM ledger_reconciliation_job
GROUP BY ALL
