SELECT sign, transaction_id, customer_id, amount, rule_based_risk_score, risk_band, reason_codes
FROM (SELECT -1 AS sign, * FROM rule_scoring_job UNION ALL SELECT 1, * FROM rule_scoring_job_after_feed)
SEMI JOIN winning_lines USING (transaction_id)
