SELECT risk_band,
       row_number() OVER (
           PARTITION BY risk_band
           ORDER BY rule_based_risk_score DESC, amount DESC, transaction_id, customer_id, merchant_id, reason_codes
       ) AS position,
       transaction_id, customer_id, merchant_id, amount, rule_based_risk_score, reason_codes
FROM rule_scoring_job
WHERE amount >= 0
QUALIFY position <= 100
