SELECT risk_band, alert_priority, count(*) AS transaction_count, sum(round(amount * 100)) / 100 AS total_amount,
       round(100 * sum(rule_based_risk_score) / count(*)) / 100 AS average_risk_score
FROM rule_scoring_job
GROUP BY ALL
