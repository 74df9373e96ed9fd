SELECT case_priority, case_status, sla_status, count(*) AS case_count,
       round(sum(round(risk_score * 100)) / count(*)) / 100 AS average_risk_score,
       sum(round(amount * 100)) / 100 AS total_amount, max(case_age_days) AS oldest_case_age_days
FROM unified_cases
GROUP BY ALL
