WITH wordings AS (
    SELECT explanation_id,
           list(wording ORDER BY place) FILTER (reason_source = 'Rule' AND place <= 5) AS rules,
           min(wording) FILTER (reason_source = 'ML') AS model
    FROM explanation_reasons
    GROUP BY ALL
)
SELECT explanation_id, transaction_id,
       format('Transaction {} was assigned priority {}. The main trigger is {}. ',
              transaction_id, explanation_priority, main_trigger)
       || 'The rule-based explanation is that '
       || CASE WHEN len(rules) > 1 THEN array_to_string(rules[:-2], ', ') || ' and ' ELSE '' END || rules[-1]
       || format('. The ML explanation is that {}.', model)
       || CASE WHEN reconciliation_case_id = '' THEN ''
               ELSE format(' It also has a reconciliation break classified as {} with {} severity.',
                           reconciliation_break_type, reconciliation_severity) END AS plain_english_explanation,
       concat(phrase, ' Reconciliation action: ' || nullif(break_action, '')) AS recommended_investigation_action
FROM explained_transactions
JOIN wordings USING (explanation_id)
LEFT JOIN review_phrases ON phrase_key = 'explanation.' || explanation_priority
