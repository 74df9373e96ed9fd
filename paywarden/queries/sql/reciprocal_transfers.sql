WITH directed AS (
    SELECT source_account_id AS payer, destination_account_id AS payee, count(*) AS transfers,
           coalesce(sum(round(amount * 100)), 0) AS cents, max(amount) AS largest
    FROM account_transfers
    GROUP BY ALL
)
SELECT there.payer AS source_account_id, there.payee AS destination_account_id,
       one.owner_id AS source_customer_id, other.owner_id AS destination_customer_id,
       there.transfers + back.transfers AS transfer_count, (there.cents + back.cents) / 100 AS total_amount,
       greatest(there.largest, back.largest) AS max_amount,
       round(least(4000 + 200 * least(transfer_count, 20)
                   + least((there.cents + back.cents) / 1000, 4000), 10000)) / 100 AS pattern_risk_score
FROM directed there
JOIN directed back ON there.payer = back.payee AND there.payee = back.payer AND there.payer < there.payee
LEFT JOIN account_owners one ON one.account_id = there.payer
LEFT JOIN account_owners other ON other.account_id = there.payee
