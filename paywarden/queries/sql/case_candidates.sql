SELECT case_source_type, source_record_id, case_priority,
       coalesce(customer_id, '') AS customer_id, coalesce(transaction_id, '') AS transaction_id,
       coalesce(account_id, '') AS account_id, coalesce(merchant_id, '') AS merchant_id,
       coalesce(amount, 0) AS amount, risk_score, risk_band, main_trigger, coalesce(case_age_days, 0) AS case_age_days
FROM (
    SELECT 'Reconciliation Break' AS case_source_type, case_id AS source_record_id,
           CASE severity WHEN 'High' THEN 'P2' WHEN 'Medium' THEN 'P3' ELSE 'P4' END AS case_priority,
           transaction_id, a_account_id AS account_id, absolute_amount_difference AS amount,
           CASE severity WHEN 'High' THEN 60 ELSE 40 END AS risk_score, severity AS risk_band,
           'Reconciliation Break' AS main_trigger, case_age_days
    FROM reconciliation_break_cases
    UNION ALL BY NAME
    SELECT 'Rule-Based Transaction Risk' AS case_source_type, alert_id AS source_record_id,
           alert_priority AS case_priority, customer_id, transaction_id, account_id, merchant_id, amount,
           rule_based_risk_score AS risk_score, risk_band, 'Rule-Based Risk' AS main_trigger
    FROM rule_alerts
    UNION ALL BY NAME
    SELECT 'Explainability Alert' AS case_source_type, explanation_id AS source_record_id,
           explanation_priority AS case_priority, customer_id, transaction_id, merchant_id, amount,
           combined_explanation_score AS risk_score, explanation_priority AS risk_band, main_trigger
    FROM explanations_without_model
    WHERE explanation_priority <> 'No Alert'
    UNION ALL BY NAME
    SELECT 'Suspicious Transfer Pattern' AS case_source_type, pattern_id AS source_record_id,
           CASE WHEN pattern_risk_score >= 80 THEN 'P1' WHEN pattern_risk_score >= 60 THEN 'P2' ELSE 'P3' END
               AS case_priority,
           source_customer_id AS customer_id, source_account_id AS account_id, total_amount AS amount,
           pattern_risk_score AS risk_score, case_priority AS risk_band, pattern_type AS main_trigger
    FROM suspicious_transfer_patterns
    WHERE pattern_risk_score >= 35
)
