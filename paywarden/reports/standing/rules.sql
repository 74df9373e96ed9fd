-- transaction_bands: Transactions and money in each risk band.
SELECT * FROM vw_transaction_risk_summary ORDER BY average_risk_score DESC;

-- customer_bands: Customers and alerts in each customer risk band.
SELECT * FROM vw_customer_risk_summary ORDER BY average_customer_score DESC;

-- riskiest_transactions: The 25 transactions that the rules score highest.
SELECT * FROM transaction_risk_scores ORDER BY rule_based_risk_score DESC, amount DESC, transaction_id LIMIT 25;

-- open_rule_alerts: Every open rule alert in the order of its number, which puts the riskiest first.
SELECT alert_id, alert_priority, risk_band, rule_based_risk_score, reason_codes, alert_owner, recommended_action,
       transaction_id, amount, customer_id, full_name
FROM transaction_risk_alerts
WHERE alert_status = 'Open'
ORDER BY length(alert_id), alert_id;

-- listed_party_transactions: Every scored transaction with a party on the watchlist, the riskiest first.
SELECT * FROM transaction_risk_scores
WHERE watchlist_match_flag = 1
ORDER BY rule_based_risk_score DESC, amount DESC, transaction_id;

-- riskiest_customers: The 25 customers that the rules score highest.
SELECT * FROM customer_risk_scores
ORDER BY customer_rule_based_risk_score DESC, alert_count DESC, total_transaction_amount DESC, customer_id
LIMIT 25;

-- common_rule_combinations: The 25 combinations of rules behind the most alerts.
SELECT reason_codes,
       count(*) AS transaction_count,
       round(sum(CAST(rule_based_risk_score AS DECIMAL(3))) / count(*), 2) AS average_risk_score,
       sum(CAST(amount AS DECIMAL(20, 2))) AS total_amount
FROM transaction_risk_alerts
GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 25;
