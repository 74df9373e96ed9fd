SELECT case_id, case_source_type, case_title, coalesce(case_description, '') AS case_description,
       coalesce(recommended_action, '') AS recommended_action
FROM unified_cases JOIN (
    SELECT case_id AS source_record_id, 'Reconciliation break: ' || break_type AS case_title,
           concat('Transaction ', transaction_id, ' has a reconciliation break classified as ', break_type, '.')
               AS case_description,
           recommended_action
    FROM reconciliation_break_cases
    UNION ALL
    SELECT alert_id, 'Rule-based risk alert: ' || risk_band,
           concat('Transaction ', transaction_id, ' triggered rule-based risk scoring with reason codes: ',
                  reason_codes, '.'),
           recommended_action
    FROM rule_alerts
    UNION ALL
    SELECT explanation_id, 'Explainable alert: ' || main_trigger, plain_english_explanation,
           recommended_investigation_action
    FROM explanation_sentences JOIN explanations_without_model USING (explanation_id)
    UNION ALL
    SELECT pattern_id, 'Suspicious transfer pattern: ' || pattern_type, pattern_explanation, recommended_action
    FROM suspicious_transfer_patterns
) USING (source_record_id)
