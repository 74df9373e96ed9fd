SELECT customer_id, transaction_count, total_transaction_amount, average_transaction_risk_score,
       max_transaction_risk_score, alert_count, customer_rule_based_risk_score, customer_risk_band
FROM customer_risk_scores
