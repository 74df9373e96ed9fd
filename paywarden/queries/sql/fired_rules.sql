-- Stored transactions and accepted feed lines side by side, each with the rules that it fires.
WITH payments AS (
    SELECT * FROM transaction_enrichment
    UNION ALL BY NAME
    SELECT p.line_id, p.customer_id, p.amount, p.channel, p.status, f.* EXCLUDE (line_id),
           (SELECT min(m.merchant_category) FROM merchants m WHERE m.merchant_id = p.merchant_id) AS merchant_category,
           coalesce(p.customer_id IN (SELECT entity_id FROM watchlist)
                    OR p.merchant_id IN (SELECT entity_id FROM watchlist), false)::INT AS watchlist_match_flag
    FROM payment_feed_ingest p JOIN risk_flag_derivation f USING (line_id)
), fired AS (
    SELECT *, [rule FOR rule IN [
        ('WATCHLIST_MATCH', 35, watchlist_match_flag = 1),
        ('PEP_CUSTOMER', 25, 1 IN (pep_flag, customer_master_pep_flag)),
        ('KYC_ISSUE', 20, kyc_issue_flag = 1),
        ('HIGH_RISK_COUNTRY', 18, high_risk_country_flag = 1),
        ('HIGH_RISK_MERCHANT_CATEGORY', 18, high_risk_category_flag = 1),
        ('HIGH_AMOUNT_TRANSACTION', 15, high_amount_flag = 1),
        ('VERY_HIGH_AMOUNT', 15, amount >= 5000),
        ('EXTREME_AMOUNT', 10, amount >= 10000),
        ('CROSS_BORDER_TRANSACTION', 10, cross_border_flag = 1),
        ('UNUSUAL_HOUR_ACTIVITY', 10, unusual_hour_flag = 1),
        ('SENSITIVE_MERCHANT_CATEGORY', 10, merchant_category IN ('Crypto Exchange', 'Gambling', 'Money Transfer')),
        ('ELEVATED_MERCHANT_CATEGORY', 6, merchant_category IN ('Cash Withdrawal', 'Luxury Goods')),
        ('CHANNEL_MONITORING_FLAG', 5, channel IN ('ATM', 'API')),
        ('NON_STANDARD_TRANSACTION_STATUS', 5, status IN ('Failed', 'Reversed')),
        ('HIGH_AMOUNT_CROSS_BORDER_COMBINATION', 8, high_amount_flag = 1 AND cross_border_flag = 1),
        ('WATCHLIST_CROSS_BORDER_COMBINATION', 10, watchlist_match_flag = 1 AND cross_border_flag = 1),
        ('PEP_HIGH_AMOUNT_COMBINATION', 10, pep_flag = 1 AND high_amount_flag = 1)
    ] IF rule[3]] AS rules
    FROM payments
)
SELECT * EXCLUDE (rules),
       least(coalesce(list_sum([rule[2] FOR rule IN rules]), 0), 100)::INT AS rule_based_risk_score,
       CASE WHEN len(rules) = 0 THEN 'NO_MAJOR_RULE_TRIGGERED'
            ELSE array_to_string([rule[1] FOR rule IN rules], '; ') END AS reason_codes,
       greatest(len(rules), 1)::INT AS reason_count
FROM fired
