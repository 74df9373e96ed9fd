SELECT worklist, position, case_id, transaction_id, break_type, severity, absolute_amount_difference, case_age_days
FROM (
    SELECT 'high_severity' AS worklist,
           row_number() OVER (ORDER BY absolute_amount_difference DESC, transaction_id) AS position, *
    FROM reconciliation_break_cases WHERE severity = 'High'
    UNION ALL
    SELECT 'amount_mismatch', row_number() OVER (ORDER BY absolute_amount_difference DESC, transaction_id), *
    FROM reconciliation_break_cases WHERE break_type LIKE '%AMOUNT_MISMATCH%'
    UNION ALL
    SELECT 'missing', row_number() OVER (ORDER BY break_type, transaction_id), *
    FROM reconciliation_break_cases WHERE break_type IN ('MISSING_IN_A', 'MISSING_IN_B')
    UNION ALL
    SELECT 'duplicate', row_number() OVER (ORDER BY b_record_count DESC, a_record_count DESC, transaction_id), *
    FROM reconciliation_break_cases WHERE break_type LIKE '%DUPLICATE%'
    UNION ALL
    SELECT 'oldest', row_number() OVER (ORDER BY case_age_days DESC, transaction_id) AS position, *
    FROM reconciliation_break_cases QUALIFY position <= 25
    UNION ALL
    SELECT 'search', row_number() OVER (
               ORDER BY list_position(['High', 'Medium', 'Low'], severity), absolute_amount_difference DESC,
                        transaction_id
           ) AS position, *
    FROM reconciliation_break_cases WHERE break_type ILIKE '%Mismatch%' QUALIFY position <= 120
)
