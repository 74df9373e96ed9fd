SELECT type_filter,
       row_number() OVER (list ORDER BY pattern_risk_score DESC, total_amount DESC, pattern_id[15:]::BIGINT)
           AS position,
       * EXCLUDE (type_filter),
       count(*) OVER list AS match_count
FROM (SELECT *, unnest(['All', pattern_type]) AS type_filter FROM suspicious_transfer_patterns)
WINDOW list AS (PARTITION BY type_filter)
QUALIFY position <= 25
