SELECT row_number() OVER (
           ORDER BY case_priority, sla_status, risk_score DESC, case_age_days DESC, case_id[6:]::BIGINT
       ) AS queue_rank,
       case_id, case_source_type, case_priority, sla_status, case_owner, customer_id, transaction_id,
       amount, risk_score, case_age_days, sla_due_at
FROM unified_cases
