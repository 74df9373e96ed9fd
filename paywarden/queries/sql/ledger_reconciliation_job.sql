WITH paired AS (
    SELECT coalesce(a.transaction_id, b.transaction_id) AS transaction_id,
           coalesce(a.record_count, 0) AS a_record_count, a.account_id AS a_account_id,
           a.booking_date AS a_booking_date, a.amount AS a_amount, a.currency AS a_currency, a.status AS a_status,
           coalesce(b.record_count, 0) AS b_record_count, b.account_id AS b_account_id,
           b.booking_date AS b_booking_date, b.amount AS b_amount, b.currency AS b_currency, b.status AS b_status,
           (b.amount::DECIMAL(18, 2) - a.amount::DECIMAL(18, 2))::DOUBLE AS amount_difference
    FROM (SELECT * FROM ledger_key_rollup WHERE file_name = 'file_a') a
    FULL JOIN (SELECT * FROM ledger_key_rollup WHERE file_name = 'file_b') b
        ON a.transaction_id IS NOT DISTINCT FROM b.transaction_id
), typed AS (
    SELECT *,
           CASE WHEN a_record_count = 0 THEN 'MISSING_IN_A' WHEN b_record_count = 0 THEN 'MISSING_IN_B'
                ELSE coalesce(nullif(concat_ws(
                    ' | ',
                    CASE WHEN a_record_count > 1 THEN 'DUPLICATE_IN_A' END,
                    CASE WHEN b_record_count > 1 THEN 'DUPLICATE_IN_B' END,
                    CASE WHEN abs(amount_difference) > 0.015 THEN 'AMOUNT_MISMATCH' END,
                    CASE WHEN a_booking_date IS DISTINCT FROM b_booking_date THEN 'DATE_MISMATCH' END,
                    CASE WHEN a_currency IS DISTINCT FROM b_currency THEN 'CURRENCY_MISMATCH' END,
                    CASE WHEN a_account_id IS DISTINCT FROM b_account_id THEN 'ACCOUNT_MISMATCH' END,
                    CASE WHEN a_status IS DISTINCT FROM b_status THEN 'STATUS_MISMATCH' END
                ), ''), 'MATCHED')
           END AS break_type
    FROM paired
)
SELECT *, split_part(break_type, ' | ', 1) AS primary_break_category,
       CASE WHEN break_type = 'MATCHED' THEN 'No Break'
            WHEN regexp_matches(break_type, 'MISSING|DUPLICATE') OR abs(amount_difference) >= 50 THEN 'High'
            WHEN regexp_matches(break_type, 'AMOUNT|DATE') THEN 'Medium' ELSE 'Low' END AS severity,
       CASE WHEN break_type = 'MATCHED' THEN 'Matched' ELSE 'Break' END AS reconciliation_status,
       greatest(DATE '2025-07-01' - coalesce(a_booking_date, b_booking_date), 0)::INT AS case_age_days
FROM typed
