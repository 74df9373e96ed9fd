SELECT printf('CASE-%07d', row_number() OVER (
           ORDER BY case_priority, risk_score DESC, amount DESC, case_source_type, source_record_id
       )) AS case_id,
       *, 'Open' AS case_status,
       CASE WHEN case_source_type = 'Reconciliation Break'
                THEN CASE WHEN case_priority <= 'P2' THEN 'Senior ' ELSE '' END || 'Reconciliation Analyst'
            WHEN case_priority > 'P2' THEN 'Operations Risk Analyst'
            WHEN case_source_type = 'Suspicious Transfer Pattern' THEN 'AML Network Analyst'
            WHEN case_priority = 'P1' THEN 'Financial Crime Senior Analyst'
            ELSE 'Financial Crime Analyst' END AS case_owner,
       TIMESTAMP '2025-07-01' - to_days(case_age_days) AS created_at,
       created_at + to_hours([4, 24, 72, 120][case_priority[2]::INT]) AS sla_due_at,
       CASE WHEN sla_due_at <= TIMESTAMP '2025-07-01' THEN 'Breached'
            WHEN sla_due_at <= TIMESTAMP '2025-07-01 08:00:00' THEN 'At Risk' ELSE 'Within SLA' END AS sla_status,
       CASE WHEN case_age_days >= 15 THEN '15+ days' WHEN case_age_days >= 8 THEN '8-14 days'
            WHEN case_age_days >= 4 THEN '4-7 days' WHEN case_age_days >= 1 THEN '1-3 days' ELSE 'Today' END
           AS case_age_bucket
FROM case_candidates
