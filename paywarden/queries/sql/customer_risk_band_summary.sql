SELECT customer_risk_band, customer_review_priority, count(*) AS customer_count,
       round(sum(round(customer_rule_based_risk_score * 100)) / count(*)) / 100 AS average_customer_score,
       sum(alert_count)::BIGINT AS total_alerts
FROM customer_risk_scores
GROUP BY ALL
