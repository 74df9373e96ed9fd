SELECT row_number() OVER (
           ORDER BY customer_rule_based_risk_score DESC, alert_count DESC, total_transaction_amount DESC, customer_id
       ) AS position,
       customer_id, full_name, transaction_count, alert_count, total_transaction_amount,
       customer_rule_based_risk_score, customer_risk_band, customer_review_priority
FROM customer_risk_scores
QUALIFY position <= 25
