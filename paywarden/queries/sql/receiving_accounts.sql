SELECT destination_account_id, owner_id AS destination_customer_id, count(*) AS transfer_count,
       count(DISTINCT source_account_id) AS unique_sources,
       coalesce(sum(round(amount * 100)), 0) / 100 AS total_amount, max(amount) AS max_amount
FROM account_transfers JOIN account_owners ON account_id = destination_account_id
GROUP BY ALL
