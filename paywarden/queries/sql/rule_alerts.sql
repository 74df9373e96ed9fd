SELECT printf('RISK-ALERT-%06d', row_number() OVER (
           ORDER BY rule_based_risk_score DESC, amount DESC,
                    transaction_id, customer_id, account_id, merchant_id, reason_codes
       )) AS alert_id,
       transaction_id, customer_id, account_id, merchant_id, amount,
       rule_based_risk_score, risk_band, alert_priority, reason_codes, 'Open' AS alert_status,
       CASE risk_band WHEN 'Critical' THEN 'Financial Crime Senior Analyst' WHEN 'High' THEN 'Financial Crime Analyst'
            ELSE 'Operations Risk Analyst' END AS alert_owner,
       phrase AS recommended_action
FROM rule_scoring_job LEFT JOIN review_phrases ON phrase_key = 'rule.' || risk_band
WHERE should_create_alert = 1
