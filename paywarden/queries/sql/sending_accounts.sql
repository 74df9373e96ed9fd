SELECT source_account_id, owner_id AS source_customer_id, count(*) AS transfer_count,
       count(DISTINCT destination_account_id) AS unique_destinations,
       coalesce(sum(round(amount * 100)), 0) / 100 AS total_amount, max(amount) AS max_amount
FROM account_transfers JOIN account_owners ON account_id = source_account_id
GROUP BY ALL
