SELECT customer_id, count(*) AS alert_explanation_count,
       count(*) FILTER (explanation_priority = 'P1') AS p1_alerts,
       count(*) FILTER (explanation_priority = 'P2') AS p2_alerts,
       count(*) FILTER (explanation_priority = 'P3') AS p3_alerts,
       max(combined_explanation_score) AS max_combined_explanation_score,
       round(sum(round(combined_explanation_score * 100)) / count(*)) / 100 AS average_combined_explanation_score,
       max(rule_based_risk_score) AS max_rule_based_risk_score,
       sum(round(amount * 100)) / 100 AS total_alert_amount,
       sum(suspicious_label)::BIGINT AS suspicious_label_count,
       coalesce(min(nullif(explanation_priority, 'No Alert')), 'No Review') AS customer_explanation_priority
FROM explained_transactions
GROUP BY ALL
