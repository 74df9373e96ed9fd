SELECT transaction_timestamp::DATE AS transaction_date,
       count(*) AS transaction_count,
       sum(round(amount * 100)) / 100 AS total_amount,
       round(sum(round(amount * 100)) / count(amount)) / 100 AS average_amount,
       sum(suspicious_label)::BIGINT AS suspicious_transaction_count,
       count(*) FILTER (watchlist_match_flag = 1) AS watchlist_match_count
FROM transaction_enrichment
GROUP BY ALL
