-- anomaly_bands: Transactions, mean scores and money in each anomaly band.
SELECT * FROM vw_ml_band_summary ORDER BY average_anomaly_percentile DESC;

-- anomaly_bands_by_signal: The anomaly bands, divided by whether the rules raised an alert too.
SELECT * FROM vw_ml_anomaly_summary ORDER BY average_anomaly_percentile DESC, combined_risk_signal;

-- rules_against_model: What both methods find, what each finds alone, and the labelled transactions among them.
SELECT * FROM vw_ml_vs_rule_summary ORDER BY transaction_count DESC, combined_risk_signal;

-- most_unusual_transactions: The 25 transactions that the model ranks highest.
SELECT * FROM ml_transaction_anomaly_scores
ORDER BY anomaly_score_percentile DESC, rule_based_risk_score DESC, amount DESC, transaction_id
LIMIT 25;

-- open_model_alerts: Every open model alert in the order of its number, which puts the most unusual first.
SELECT * FROM ml_transaction_anomaly_alerts WHERE ml_alert_status = 'Open' ORDER BY length(ml_alert_id), ml_alert_id;

-- missed_by_rules: Every model alert on a transaction that the rules let pass.
SELECT * FROM ml_transaction_anomaly_alerts
WHERE combined_risk_signal = 'ML Only'
ORDER BY length(ml_alert_id), ml_alert_id;

-- confirmed_by_rules: Every model alert on a transaction that the rules flagged too.
SELECT * FROM ml_transaction_anomaly_alerts
WHERE combined_risk_signal = 'Rule and ML'
ORDER BY length(ml_alert_id), ml_alert_id;

-- most_unusual_customers: The 25 customers with the most unusual transactions.
SELECT * FROM ml_customer_anomaly_summary
ORDER BY max_anomaly_score_percentile DESC, ml_alert_count DESC, customer_id
LIMIT 25;
