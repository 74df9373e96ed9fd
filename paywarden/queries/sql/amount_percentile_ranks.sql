SELECT transaction_id, amount, percentile AS amount_percentile,
       CASE WHEN percentile >= 99 THEN 'Critical' WHEN percentile >= 95 THEN 'High' WHEN percentile >= 90 THEN 'Medium'
            ELSE 'Low' END AS band
FROM (
    SELECT transaction_id, amount,
           round(5000 * (rank() OVER (ORDER BY amount) + count(*) OVER (ORDER BY amount)) / count(*) OVER ()) / 100
               AS percentile
    FROM bank_transactions
    WHERE amount IS NOT NULL
)
