WITH renewed AS (
    SELECT transaction_id, unnest(['Rule-Based Transaction Risk', 'Explainability Alert']) AS case_source_type
    FROM winning_lines
), opened AS (
    SELECT printf('CASE-%07d', (SELECT count(*) FROM unified_cases) + row_number() OVER (
               ORDER BY case_priority, risk_score DESC, amount DESC, case_source_type, transaction_id
           )) AS case_id,
           *, 'Open' AS case_status, TIMESTAMP '2025-07-08' AS created_at,
           CASE case_priority WHEN 'P1' THEN 'Financial Crime Senior Analyst' WHEN 'P2' THEN 'Financial Crime Analyst'
                              ELSE 'Operations Risk Analyst' END AS case_owner,
           created_at + to_hours([4, 24, 72, 120][case_priority[2]::INT]) AS sla_due_at
    FROM case_candidates_after_feed SEMI JOIN renewed USING (transaction_id, case_source_type)
), carried AS (
    SELECT * REPLACE (
        CASE WHEN [transaction_id, case_source_type] IN (SELECT [transaction_id, case_source_type] FROM opened)
                 THEN 'Closed'
             WHEN [transaction_id, case_source_type] IN (SELECT [transaction_id, case_source_type] FROM renewed)
                 THEN 'Resolved'
             ELSE 'Open' END AS case_status)
    FROM unified_cases
), aged AS (
    SELECT * REPLACE (
        CASE WHEN case_status <> 'Open' THEN 'Closed' WHEN sla_due_at <= TIMESTAMP '2025-07-08' THEN 'Breached'
             WHEN sla_due_at <= TIMESTAMP '2025-07-08 08:00:00' THEN 'At Risk' ELSE 'Within SLA' END AS sla_status,
        date_sub('day', created_at, TIMESTAMP '2025-07-08')::INT AS case_age_days)
    FROM (FROM carried UNION ALL BY NAME FROM opened)
)
SELECT case_id, case_source_type, case_priority, customer_id, transaction_id, amount, risk_score, main_trigger,
       case_status, case_owner, created_at, sla_due_at, sla_status, case_age_days,
       CASE WHEN case_age_days >= 15 THEN '15+ days' WHEN case_age_days >= 8 THEN '8-14 days'
            WHEN case_age_days >= 4 THEN '4-7 days' WHEN case_age_days >= 1 THEN '1-3 days' ELSE 'Today' END
           AS case_age_bucket,
       if(case_status = 'Open', row_number() OVER (
           PARTITION BY case_status
           ORDER BY case_priority, sla_status, risk_score DESC, case_age_days DESC, case_id[6:]::BIGINT
       ), NULL) AS queue_rank
FROM aged
