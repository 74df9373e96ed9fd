SELECT customer_id, full_name, transaction_count, customer_rule_based_risk_score, customer_risk_band,
       alert_explanation_count, max_combined_explanation_score, customer_explanation_priority,
       coalesce(len(case_ids), 0) AS case_count, coalesce(case_ids[:25], []) AS top_case_ids
FROM customer_risk_scores
LEFT JOIN customer_explanation_summary USING (customer_id)
LEFT JOIN (
    SELECT customer_id, list(case_id ORDER BY case_id[6:]::BIGINT) AS case_ids FROM unified_cases GROUP BY ALL
) USING (customer_id)
WHERE customer_id <> ''
