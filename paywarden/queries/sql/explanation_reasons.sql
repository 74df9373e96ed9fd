SELECT events.*, coalesce(phrase, replace(lower(reason_code), '_', ' ')) AS wording
FROM (
    SELECT *, 'Rule' AS reason_source, unnest(string_split(reason_codes, '; ')) AS reason_code,
           generate_subscripts(string_split(reason_codes, '; '), 1) AS place
    FROM explained_transactions
    UNION ALL
    SELECT *, 'ML', 'STATISTICAL_PATTERN_ANOMALY', 1 FROM explained_transactions
    UNION ALL
    SELECT *, 'Reconciliation', reconciliation_break_type, 1 FROM explained_transactions
    WHERE reconciliation_case_id <> ''
) events
LEFT JOIN review_phrases ON phrase_key = 'reason.' || reason_code
