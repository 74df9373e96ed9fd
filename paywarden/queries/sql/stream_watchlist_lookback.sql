WITH payments AS (
    SELECT 'history' AS payment_source, * FROM bank_transactions
    UNION ALL BY NAME
    SELECT 'feed' AS payment_source, * FROM payment_feed_ingest WHERE reject_reason IS NULL
)
SELECT watchlist_id, entity_id, watchlist_type, matched_side, payment_source, line_id, transaction_id,
       transaction_timestamp, amount
FROM (
    SELECT *, 'Customer' AS matched_side FROM payments JOIN watchlist ON entity_id = customer_id
    UNION ALL
    SELECT *, 'Merchant' FROM payments JOIN watchlist ON entity_id = merchant_id
)
