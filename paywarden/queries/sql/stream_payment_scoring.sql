SELECT line_id, transaction_id, customer_id, amount, merchant_category, watchlist_match_flag,
       rule_based_risk_score, risk_band, alert_priority, reason_codes
FROM graded_payments
WHERE line_id IS NOT NULL
