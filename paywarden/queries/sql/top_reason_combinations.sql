SELECT row_number() OVER (ORDER BY count(*) DESC, reason_codes) AS position,
       reason_codes, count(*) AS transaction_count,
       round(100 * sum(rule_based_risk_score) / count(*)) / 100 AS average_risk_score,
       sum(round(amount * 100)) / 100 AS total_amount
FROM rule_scoring_job
WHERE should_create_alert = 1
GROUP BY reason_codes
QUALIFY position <= 25
