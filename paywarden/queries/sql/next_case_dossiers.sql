WITH subjects AS (
    SELECT unnest(['Transaction', 'Customer']) AS subject_type, unnest([transaction_id, customer_id]) AS subject_id
    FROM case_work_queue WHERE queue_rank <= 10
), records (subject_type, subject_id, source_table, record_id, priority, score) AS (
    SELECT unnest(['Transaction', 'Customer']), unnest([transaction_id, customer_id]), 'case_management_cases',
           case_id, case_priority, risk_score
    FROM unified_cases
    UNION ALL
    SELECT 'Transaction', transaction_id, 'transaction_risk_scores',
           transaction_id, alert_priority, rule_based_risk_score
    FROM rule_scoring_job
    UNION ALL
    SELECT 'Transaction', transaction_id, 'alert_explanations',
           explanation_id, explanation_priority, combined_explanation_score
    FROM explanations_without_model
    UNION ALL
    SELECT 'Customer', customer_id, 'customer_risk_scores',
           customer_id, customer_review_priority, customer_rule_based_risk_score
    FROM customer_risk_scores
    UNION ALL
    SELECT 'Customer', customer_id, 'customer_explanation_summary',
           customer_id, customer_explanation_priority, max_combined_explanation_score
    FROM customer_explanation_summary
)
FROM records SEMI JOIN subjects USING (subject_type, subject_id) WHERE subject_id <> ''
