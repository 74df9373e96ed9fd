SELECT transaction_id, transaction_timestamp FROM transaction_upsert WHERE line_id IS NOT NULL
