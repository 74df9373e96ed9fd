WITH texts AS (
    SELECT entity_id AS search_text FROM watchlist
    UNION SELECT phrase FROM review_phrases
    UNION SELECT unnest(['Mismatch', 'p3', '|', '%'])
), fields AS (
    SELECT case_id, unnest(range(5)) AS place,
           unnest(['case_title', 'customer_id', 'transaction_id', 'case_description', 'recommended_action']) AS field,
           lower(unnest([case_title, customer_id, transaction_id, case_description, recommended_action])) AS content
    FROM unified_cases JOIN case_narratives USING (case_id)
), hits AS (
    SELECT search_text, case_id, list(field ORDER BY place) AS matched_fields
    FROM fields JOIN (SELECT *, lower(search_text) AS lowered FROM texts WHERE search_text <> '')
        ON contains(content, lowered)
    GROUP BY ALL
)
SELECT hits.*, case_source_type, case_priority, sla_status, case_owner, amount, risk_score
FROM hits JOIN unified_cases USING (case_id)
