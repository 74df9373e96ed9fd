SELECT row_number() OVER (ORDER BY count(*) DESC, max(risk_score) DESC, transaction_id) AS position,
       transaction_id, count(*) AS case_count,
       array_to_string(list_sort(list(DISTINCT case_source_type)), '; ') AS case_sources,
       max(case_priority) AS max_priority, max(risk_score) AS max_risk_score,
       sum(round(amount * 100)) / 100 AS total_amount
FROM unified_cases
WHERE transaction_id <> ''
GROUP BY transaction_id
HAVING case_count > 1
QUALIFY position <= 25
