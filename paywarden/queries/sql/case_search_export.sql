SELECT row_number() OVER (ORDER BY case_id[6:]::BIGINT) AS position,
       case_id, case_source_type, case_priority, sla_status, case_owner, case_title, customer_id, transaction_id,
       amount, risk_score
FROM unified_cases JOIN case_narratives USING (case_id, case_source_type)
WHERE case_priority = 'P2' AND sla_status = 'Breached'
  AND concat_ws('|', customer_id, transaction_id, case_title, case_description, recommended_action) ILIKE '%Duplicate%'
QUALIFY position <= 120
