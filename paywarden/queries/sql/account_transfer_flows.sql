SELECT account_id,
       coalesce(sent.transfers, 0) AS outgoing_transfer_count,
       coalesce(sent.cents, 0) / 100 AS outgoing_transfer_amount,
       coalesce(got.transfers, 0) AS incoming_transfer_count,
       coalesce(got.cents, 0) / 100 AS incoming_transfer_amount
FROM (SELECT DISTINCT account_id FROM accounts)
LEFT JOIN (
    SELECT source_account_id, count(*), sum(round(amount * 100)) FROM account_transfers GROUP BY 1
) sent (account_id, transfers, cents) USING (account_id)
LEFT JOIN (
    SELECT destination_account_id, count(*), sum(round(amount * 100)) FROM account_transfers GROUP BY 1
) got (account_id, transfers, cents) USING (account_id)
