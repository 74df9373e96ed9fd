SELECT * EXCLUDE (reason_codes, reason_count),
       CASE WHEN rule_based_risk_score >= 75 THEN 'Critical' WHEN rule_based_risk_score >= 55 THEN 'High'
            WHEN rule_based_risk_score >= 30 THEN 'Medium' ELSE 'Low' END AS risk_band,
       CASE risk_band WHEN 'Critical' THEN 'P1' WHEN 'High' THEN 'P2' WHEN 'Medium' THEN 'P3' ELSE 'No Alert' END
           AS alert_priority,
       (rule_based_risk_score >= 30)::INT AS should_create_alert,
       reason_codes, reason_count
FROM fired_rules
