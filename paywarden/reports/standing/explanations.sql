-- review_queues: Explained alerts per queue and trigger.
SELECT * FROM vw_explainability_priority_summary ORDER BY average_combined_score DESC, main_trigger;

-- leading_explanations: The 25 explanations with the highest combined score.
SELECT * FROM alert_explanations ORDER BY length(explanation_id), explanation_id LIMIT 25;

-- common_reasons: The single reasons, by how many transactions they touch.
SELECT * FROM vw_top_explanation_reasons
ORDER BY transaction_count DESC, average_combined_explanation_score DESC, reason_code;

-- urgent_explanations: Every P1 explanation, the highest score first.
SELECT * FROM alert_explanations WHERE explanation_priority = 'P1' ORDER BY length(explanation_id), explanation_id;

-- doubly_triggered: Every explanation that both the rules and the model triggered.
SELECT * FROM alert_explanations
WHERE startswith(main_trigger, 'Rule + ML')
ORDER BY length(explanation_id), explanation_id;

-- explained_breaks: Every explanation whose transaction also has a reconciliation break.
SELECT * FROM alert_explanations WHERE reconciliation_case_id <> '' ORDER BY length(explanation_id), explanation_id;

-- most_explained_customers: The 25 customers with the highest-scoring explanations.
SELECT * FROM customer_explanation_summary
ORDER BY max_combined_explanation_score DESC, alert_explanation_count DESC, customer_id
LIMIT 25;
