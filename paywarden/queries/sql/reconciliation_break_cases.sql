SELECT printf('REC-CASE-%06d', row_number() OVER (ORDER BY severity, abs(amount_difference) DESC, transaction_id))
           AS case_id,
       transaction_id, break_type, primary_break_category, severity, a_record_count, b_record_count, a_account_id,
       abs(amount_difference) AS absolute_amount_difference, case_age_days, 'Open' AS case_status,
       CASE severity WHEN 'High' THEN 'Senior Reconciliation Analyst' WHEN 'Medium' THEN 'Reconciliation Analyst'
            ELSE 'Operations Analyst' END AS case_owner,
       coalesce(phrase, (SELECT phrase FROM review_phrases WHERE phrase_key = 'break.default')) AS recommended_action
FROM ledger_reconciliation_job LEFT JOIN review_phrases ON phrase_key = 'break.' || primary_break_category
WHERE reconciliation_status = 'Break'
