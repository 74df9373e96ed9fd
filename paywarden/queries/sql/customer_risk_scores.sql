WITH figures AS (
    SELECT customer_id, min(full_name) AS full_name, count(transaction_id) AS transaction_count,
           coalesce(sum(round(amount * 100)), 0) / 100 AS total_transaction_amount,
           round(sum(round(amount * 100)) / count(amount)) / 100 AS average_transaction_amount,
           max(amount) AS max_transaction_amount,
           round(100 * sum(rule_based_risk_score) / count(*)) / 100 AS average_transaction_risk_score,
           max(rule_based_risk_score) AS max_transaction_risk_score,
           count(*) FILTER (should_create_alert = 1) AS alert_count,
           count(*) FILTER (risk_band = 'Critical') AS critical_transaction_count,
           count(*) FILTER (risk_band = 'High') AS high_transaction_count,
           count(*) FILTER (risk_band = 'Medium') AS medium_transaction_count,
           count(*) FILTER (watchlist_match_flag = 1) AS watchlist_match_count,
           coalesce(sum(suspicious_label), 0)::BIGINT AS suspicious_label_count
    FROM rule_scoring_job
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), scored AS (
    SELECT *, round(least(
               0.45 * max_transaction_risk_score + 0.25 * average_transaction_risk_score::DECIMAL(5, 2)
               + 2 * least(alert_count, 10) + 4 * least(watchlist_match_count, 5)
               + 3 * least(critical_transaction_count, 5) + 2 * least(high_transaction_count, 5), 100), 2) AS score
    FROM figures
)
SELECT * EXCLUDE (score), score::DOUBLE AS customer_rule_based_risk_score,
       CASE WHEN score >= 75 THEN 'Critical' WHEN score >= 55 THEN 'High' WHEN score >= 30 THEN 'Medium' ELSE 'Low' END
           AS customer_risk_band,
       CASE WHEN score >= 75 THEN 'P1' WHEN score >= 55 THEN 'P2' WHEN score >= 30 THEN 'P3' ELSE 'No Review' END
           AS customer_review_priority
FROM scored
