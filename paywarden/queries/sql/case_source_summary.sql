SELECT case_source_type, case_priority, count(*) AS case_count,
       round(sum(round(risk_score * 100)) / count(*)) / 100 AS average_risk_score,
       sum(round(amount * 100)) / 100 AS total_amount,
       count(*) FILTER (sla_status = 'Breached') AS breached_cases,
       count(*) FILTER (sla_status = 'At Risk') AS at_risk_cases
FROM unified_cases
GROUP BY ALL
