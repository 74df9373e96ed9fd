WITH facts AS (
    SELECT transaction_date, transaction_count AS count_before, total_amount AS amount_before
    FROM daily_transaction_summary
    UNION ALL BY NAME
    FROM daily_transaction_summary_after_feed
    UNION ALL BY NAME
    SELECT transaction_timestamp::DATE AS transaction_date, 1 AS added FROM winning_lines
    UNION ALL BY NAME
    SELECT transaction_timestamp::DATE AS transaction_date, 1 AS removed
    FROM bank_transactions SEMI JOIN winning_lines USING (transaction_id)
)
SELECT transaction_date,
       CASE WHEN count(count_before) = 0 THEN 'new' WHEN count(transaction_count) = 0 THEN 'gone'
            WHEN count(added) + count(removed) > 0 THEN 'restated' ELSE 'unchanged' END AS day_status,
       count(removed) AS removed_rows, count(added) AS added_rows,
       any_value(count_before) AS previous_transaction_count, any_value(amount_before) AS previous_total_amount,
       any_value(transaction_count) AS transaction_count, any_value(total_amount) AS total_amount,
       any_value(average_amount) AS average_amount,
       any_value(suspicious_transaction_count) AS suspicious_transaction_count,
       any_value(watchlist_match_count) AS watchlist_match_count
FROM facts
GROUP BY transaction_date
