SELECT worklist, position, case_id, case_source_type, case_priority, sla_status, case_owner,
       risk_score, case_age_days, sla_due_at
FROM (
    SELECT 'sla' AS worklist,
           row_number() OVER (ORDER BY sla_status = 'At Risk', risk_score DESC, case_id[6:]::BIGINT) AS position, *
    FROM unified_cases WHERE sla_status <> 'Within SLA'
    UNION ALL
    SELECT 'p1', row_number() OVER (ORDER BY risk_score DESC, amount DESC, case_id[6:]::BIGINT), *
    FROM unified_cases WHERE case_priority = 'P1'
    UNION ALL
    SELECT 'oldest',
           row_number() OVER (ORDER BY case_age_days DESC, risk_score DESC, case_id[6:]::BIGINT) AS position, *
    FROM unified_cases QUALIFY position <= 50
)
