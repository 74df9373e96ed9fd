WITH split AS (
    SELECT line_id,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){10}') AS well_formed,
           [
               nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
               FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] AS f
    FROM payment_feed
    WHERE line IS NULL OR NOT starts_with(line, 'transaction_id,')
), judged AS (
    SELECT line_id,
           CASE WHEN well_formed IS NOT TRUE THEN 'MALFORMED'
                WHEN list_count(f[1:6]) < 6 THEN 'MISSING_FIELD'
                WHEN strftime(try_strptime(f[2], '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%S') IS DISTINCT FROM f[2]
                    THEN 'BAD_TIMESTAMP'
                WHEN NOT regexp_full_match(f[6], '-?[0-9]{1,12}(\.[0-9]{1,2})?') THEN 'BAD_AMOUNT'
                WHEN try_cast(f[6] AS DOUBLE) < 0 THEN 'NEGATIVE_AMOUNT'
                WHEN f[7] NOT IN ('GBP', 'EUR', 'USD') THEN 'BAD_CURRENCY'
                WHEN f[10] NOT IN ('Completed', 'Pending', 'Failed', 'Reversed') THEN 'BAD_STATUS'
           END AS reject_reason,
           CASE WHEN reject_reason IS NULL THEN f END AS ok
    FROM split
)
SELECT line_id, reject_reason, ok[1] AS transaction_id, ok[2]::TIMESTAMP AS transaction_timestamp,
       ok[3] AS customer_id, ok[4] AS account_id, ok[5] AS merchant_id, ok[6]::DOUBLE AS amount, ok[7] AS currency,
       ok[8] AS channel, ok[9] AS transaction_type, ok[10] AS status
FROM judged
