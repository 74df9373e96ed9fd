SELECT scope AS case_source_type, count(*) AS total_cases,
       count(*) FILTER (case_priority = 'P1') AS p1_cases, count(*) FILTER (case_priority = 'P2') AS p2_cases,
       count(*) FILTER (case_priority = 'P3') AS p3_cases, count(*) FILTER (case_priority = 'P4') AS p4_cases,
       count(*) FILTER (sla_status = 'Breached') AS breached_sla_cases,
       count(*) FILTER (sla_status = 'At Risk') AS at_risk_sla_cases,
       count(*) FILTER (sla_status = 'Within SLA') AS within_sla_cases,
       count(DISTINCT customer_id) FILTER (customer_id <> '') AS unique_customers_in_cases,
       count(DISTINCT transaction_id) FILTER (transaction_id <> '') AS unique_transactions_in_cases
FROM (SELECT unnest([case_source_type, 'All']) AS scope, * FROM unified_cases)
GROUP BY scope
