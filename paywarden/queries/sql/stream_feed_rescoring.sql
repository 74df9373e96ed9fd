SELECT customer_id, e.customer_rule_based_risk_score AS previous_risk_score, e.customer_risk_band AS previous_risk_band,
       l.transaction_count, l.alert_count, l.max_transaction_risk_score, l.customer_rule_based_risk_score,
       l.customer_risk_band,
       CASE WHEN e.customer_risk_band IS NULL THEN 'new'
            WHEN l.customer_risk_band IS NULL THEN 'gone'
            WHEN l.customer_risk_band = e.customer_risk_band THEN 'same'
            WHEN l.customer_rule_based_risk_score > e.customer_rule_based_risk_score THEN 'up'
            ELSE 'down'
       END AS band_change
FROM customer_risk_scores e FULL JOIN customer_risk_scores_after_feed l USING (customer_id)
