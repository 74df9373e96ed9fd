WITH evidence AS (
    SELECT coalesce(s.transaction_id, '') AS transaction_id, coalesce(customer_id, '') AS customer_id,
           coalesce(merchant_id, '') AS merchant_id, coalesce(amount, 0) AS amount,
           rule_based_risk_score, reason_codes, watchlist_match_flag, coalesce(suspicious_label, 0) AS suspicious_label,
           coalesce(case_id, '') AS reconciliation_case_id, coalesce(break_type, '') AS reconciliation_break_type,
           coalesce(severity, '') AS reconciliation_severity,
           (45 * rule_based_risk_score
            + CASE severity WHEN 'High' THEN 1200 WHEN 'Medium' THEN 700 WHEN 'Low' THEN 300 ELSE 0 END
            + 800 * watchlist_match_flag + CASE WHEN s.suspicious_label = 1 THEN 500 ELSE 0 END) / 100
               AS combined_explanation_score,
           CASE WHEN combined_explanation_score >= 80 THEN 'P1' WHEN combined_explanation_score >= 60 THEN 'P2'
                WHEN combined_explanation_score >= 35 THEN 'P3' ELSE 'No Alert' END AS explanation_priority,
           CASE WHEN should_create_alert = 1 AND case_id IS NOT NULL THEN 'Rule + Reconciliation'
                WHEN should_create_alert = 1 THEN 'Rule Only'
                WHEN case_id IS NOT NULL THEN 'Reconciliation Only' ELSE 'No Alert' END AS main_trigger,
           currency, merchant_category, channel, b.recommended_action AS break_action
    FROM rule_scoring_job s LEFT JOIN reconciliation_break_cases b USING (transaction_id)
)
SELECT printf('EXP-%06d', row_number() OVER (
           ORDER BY combined_explanation_score DESC, rule_based_risk_score DESC, amount DESC, transaction_id,
                    customer_id, merchant_id, reason_codes, suspicious_label, reconciliation_case_id
       )) AS explanation_id, *
FROM evidence
WHERE explanation_priority <> 'No Alert' OR main_trigger <> 'No Alert' OR suspicious_label = 1
