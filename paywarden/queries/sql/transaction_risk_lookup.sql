SELECT transaction_id, 'explanation' AS record_source, customer_id, amount, rule_based_risk_score, reason_codes,
       explanation_id, explanation_priority, combined_explanation_score
FROM explained_transactions
WHERE transaction_id <> ''
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY explanation_id[5:]::BIGINT) = 1
UNION ALL
SELECT transaction_id, 'rule_score', customer_id, amount, rule_based_risk_score, reason_codes, NULL, NULL, NULL
FROM rule_scoring_job ANTI JOIN explained_transactions USING (transaction_id)
WHERE transaction_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY rule_based_risk_score DESC, amount DESC, customer_id, reason_codes
) = 1
