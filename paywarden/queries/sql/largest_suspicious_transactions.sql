SELECT row_number() OVER (
           ORDER BY amount DESC, transaction_id, customer_id, merchant_id, full_name, merchant_name, currency
       ) AS position,
       transaction_id, customer_id, merchant_id, full_name, merchant_name, currency, amount
FROM transaction_enrichment
WHERE suspicious_label = 1
QUALIFY position <= 20
