SELECT case_id, c.case_source_type IS NOT NULL AS found, c.case_source_type, source_record_id, case_priority,
       case_priority[2]::INT AS priority_rank, case_status, case_owner, case_title, case_description,
       recommended_action, created_at, sla_due_at, sla_status, case_age_days, case_age_bucket, customer_id,
       transaction_id, account_id, merchant_id, amount, risk_score, risk_band, main_trigger
FROM (SELECT unnest(['CASE-0000001', 'CASE-0000250', 'CASE-0005000', 'CASE-0000000', 'case-0000002']) AS case_id)
LEFT JOIN unified_cases c USING (case_id)
LEFT JOIN case_narratives USING (case_id)
