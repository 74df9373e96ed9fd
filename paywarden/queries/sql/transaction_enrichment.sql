SELECT t.transaction_id, t.transaction_timestamp, t.customer_id, c.full_name, c.country AS customer_master_country,
       c.country_risk_level, c.customer_segment, c.kyc_status, c.pep_flag AS customer_master_pep_flag,
       t.account_id, a.account_type, a.account_status,
       t.merchant_id, m.merchant_name, t.merchant_category, m.merchant_country, m.merchant_country_risk_level,
       t.amount, t.currency, t.channel, t.transaction_type, t.status,
       t.cross_border_flag, t.high_amount_flag, t.unusual_hour_flag, t.high_risk_category_flag,
       t.high_risk_country_flag, t.kyc_issue_flag, t.pep_flag,
       (coalesce(payer.entity_id, payee.entity_id) IS NOT NULL)::INT AS watchlist_match_flag,
       coalesce(payer.watchlist_type, payee.watchlist_type) AS watchlist_type,
       coalesce(payer.risk_reason, payee.risk_reason) AS watchlist_risk_reason,
       t.suspicious_label
FROM bank_transactions t
LEFT JOIN customers c USING (customer_id)
LEFT JOIN accounts a USING (account_id)
LEFT JOIN merchants m USING (merchant_id)
LEFT JOIN watchlist payer ON payer.entity_id = t.customer_id
LEFT JOIN watchlist payee ON payee.entity_id = t.merchant_id
