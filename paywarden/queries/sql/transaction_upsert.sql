WITH winners AS (
    SELECT p.* EXCLUDE (reject_reason)
    FROM payment_feed_ingest p JOIN payment_feed raw USING (line_id)
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT transaction_id, transaction_timestamp, customer_id, account_id, merchant_id, amount, currency, channel,
       transaction_type, status, 'unchanged' AS change_type, NULL::BIGINT AS line_id
FROM bank_transactions ANTI JOIN winners USING (transaction_id)
UNION ALL BY NAME
SELECT *, 'updated' AS change_type FROM winners SEMI JOIN bank_transactions USING (transaction_id)
UNION ALL BY NAME
SELECT *, 'inserted' AS change_type FROM winners ANTI JOIN bank_transactions USING (transaction_id)
