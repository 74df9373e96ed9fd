-- case_headlines: The control room's figures, overall and per source.
SELECT * FROM vw_case_management_headlines ORDER BY total_cases DESC, case_source_type;

-- cases_by_priority: How many cases each priority has.
SELECT case_priority, count(*) AS case_count FROM case_management_cases GROUP BY ALL ORDER BY ALL;

-- deadlines_by_priority: Volume, value and age of the cases by priority and deadline status.
SELECT * FROM vw_case_management_priority_summary ORDER BY case_priority, case_count DESC, sla_status;

-- cases_by_source: Volume, value and overdue cases by source and priority.
SELECT * FROM vw_case_management_source_summary ORDER BY ALL;

-- team_workload: Open, overdue and at-risk cases per team and priority.
SELECT * FROM vw_case_management_owner_queue ORDER BY open_case_count DESC, case_owner, case_priority;

-- work_queue: Every open case, in the order in which analysts take them.
SELECT * FROM case_management_work_queue ORDER BY queue_rank;

-- urgent_cases: Every P1 case in the order of its number, which puts the riskiest first.
SELECT * FROM case_management_cases WHERE case_priority = 'P1' ORDER BY length(case_id), case_id;

-- overdue_cases: Every case past its deadline, then every case near it.
SELECT * FROM case_management_cases
WHERE sla_status IN ('Breached', 'At Risk')
ORDER BY sla_status DESC, risk_score DESC, length(case_id), case_id;

-- oldest_cases: The 50 cases that have been open longest.
SELECT * FROM case_management_cases
WHERE case_status = 'Open'
ORDER BY case_age_days DESC, risk_score DESC, length(case_id), case_id
LIMIT 50;

-- customers_by_case_count: The 25 customers with the most cases.
SELECT * FROM vw_case_management_busiest_customers ORDER BY position;

-- transactions_by_case_count: The 25 transactions that raised the most cases.
SELECT * FROM vw_case_management_busiest_transactions ORDER BY position;
