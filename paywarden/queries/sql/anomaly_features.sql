SELECT transaction_id, customer_id, account_id, merchant_id, suspicious_label, amount,
       hour(transaction_timestamp)::INT AS transaction_hour,
       (isodow(transaction_timestamp) - 1)::INT AS transaction_day_of_week,
       cross_border_flag, high_amount_flag, unusual_hour_flag, high_risk_category_flag, high_risk_country_flag,
       kyc_issue_flag, pep_flag, watchlist_match_flag, rule_based_risk_score, reason_count,
       coalesce(merchant_category, 'Unknown') AS merchant_category,
       coalesce(currency, 'Unknown') AS currency,
       coalesce(channel, 'Unknown') AS channel,
       coalesce(transaction_type, 'Unknown') AS transaction_type,
       coalesce(status, 'Unknown') AS status,
       coalesce(customer_segment, 'Unknown') AS customer_segment,
       coalesce(country_risk_level, 'Unknown') AS country_risk_level,
       coalesce(merchant_country_risk_level, 'Unknown') AS merchant_country_risk_level
FROM rule_scoring_job
