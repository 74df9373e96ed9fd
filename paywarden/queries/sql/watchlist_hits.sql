SELECT transaction_id, customer_id, full_name, merchant_id, merchant_name, amount, risk_band, rule_based_risk_score,
       watchlist_type, watchlist_risk_reason, reason_codes
FROM rule_scoring_job
WHERE watchlist_match_flag = 1
