SELECT t.* EXCLUDE (transfer_purpose, channel),
       sender.customer_id AS source_customer_id, receiver.customer_id AS destination_customer_id
FROM account_transfers t
LEFT JOIN accounts sender ON sender.account_id = source_account_id
LEFT JOIN accounts receiver ON receiver.account_id = destination_account_id
