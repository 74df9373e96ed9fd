WITH patterns AS (
    SELECT pattern_type, coalesce(COLUMNS('_id$'), ''), transfer_count, total_amount, max_amount, pattern_risk_score
    FROM (
        SELECT 'RECIPROCAL_TRANSFERS' AS pattern_type, * FROM reciprocal_transfers
        UNION ALL BY NAME SELECT 'HIGH_OUTBOUND_TRANSFER_HUB' AS pattern_type, * FROM outbound_transfer_hubs
        UNION ALL BY NAME SELECT 'HIGH_INBOUND_COLLECTION_HUB' AS pattern_type, * FROM inbound_collection_hubs
    )
)
SELECT printf('GRAPH-PATTERN-%06d', row_number() OVER (
           ORDER BY pattern_risk_score DESC, total_amount DESC, transfer_count DESC,
                    pattern_type, source_account_id, destination_account_id
       )) AS pattern_id,
       patterns.*, meaning.phrase AS pattern_explanation, advice.phrase AS recommended_action
FROM patterns
LEFT JOIN review_phrases meaning ON meaning.phrase_key = 'pattern.' || pattern_type
LEFT JOIN review_phrases advice ON advice.phrase_key = 'pattern_action.' || pattern_type
