SELECT file_name, transaction_id, count(*) AS record_count,
       string_agg(DISTINCT recon_reference, '; ' ORDER BY recon_reference) AS recon_references,
       string_agg(DISTINCT source_system, '; ' ORDER BY source_system) AS source_systems,
       any_value(account_id ORDER BY recon_reference, account_id) AS account_id,
       any_value(booking_date ORDER BY recon_reference, booking_date) AS booking_date,
       round(any_value(amount ORDER BY recon_reference, amount) * 100) / 100 AS amount,
       any_value(currency ORDER BY recon_reference, currency) AS currency,
       any_value(status ORDER BY recon_reference, status) AS status
FROM (
    SELECT 'file_a' AS file_name, * FROM reconciliation_file_a
    UNION ALL SELECT 'file_b', * FROM reconciliation_file_b
)
GROUP BY ALL
