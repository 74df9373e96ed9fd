SELECT row_number() OVER (ORDER BY count(*) DESC, max(risk_score) DESC, customer_id) AS position,
       customer_id, count(*) AS case_count,
       count(*) FILTER (case_priority = 'P1') AS p1_cases, count(*) FILTER (case_priority = 'P2') AS p2_cases,
       sum(round(amount * 100)) / 100 AS total_case_amount,
       round(sum(round(risk_score * 100)) / count(*)) / 100 AS average_risk_score, max(risk_score) AS max_risk_score
FROM unified_cases
WHERE customer_id <> ''
GROUP BY customer_id
QUALIFY position <= 25
