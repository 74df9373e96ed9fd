SELECT case_owner, case_priority, count(*) AS open_case_count,
       round(sum(round(risk_score * 100)) / count(*)) / 100 AS average_risk_score,
       max(case_age_days) AS oldest_case_age_days,
       count(*) FILTER (sla_status = 'Breached') AS breached_cases,
       count(*) FILTER (sla_status = 'At Risk') AS at_risk_cases
FROM unified_cases
GROUP BY ALL
