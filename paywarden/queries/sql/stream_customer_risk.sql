SELECT customer_id, transaction_count, alert_count, average_transaction_risk_score, max_transaction_risk_score,
       customer_rule_based_risk_score, customer_risk_band, customer_review_priority
FROM customer_risk_scores
