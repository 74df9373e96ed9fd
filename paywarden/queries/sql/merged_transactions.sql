WITH winners AS (SELECT * EXCLUDE (change_type) FROM transaction_upsert WHERE line_id IS NOT NULL)
SELECT * FROM bank_transactions ANTI JOIN winners USING (transaction_id)
UNION ALL BY NAME
SELECT * EXCLUDE (line_id),
       (SELECT min(merchant_category) FROM merchants m WHERE m.merchant_id = w.merchant_id) AS merchant_category
FROM winners w JOIN risk_flag_derivation USING (line_id, transaction_id)
