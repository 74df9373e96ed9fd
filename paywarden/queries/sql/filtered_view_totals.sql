WITH views AS (
    SELECT 'cases' AS view_name, case_priority AS mix_group, sla_status AS mix_subgroup, count(*) AS row_count,
           sum(round(amount * 100)) AS cents, count(*) FILTER (case_priority = 'P1') AS p1_count,
           count(*) FILTER (sla_status = 'Breached') AS breached_count
    FROM unified_cases JOIN case_narratives USING (case_id, case_source_type)
    WHERE concat_ws('|', customer_id, transaction_id, case_title, case_description, recommended_action) ILIKE '%Amount%'
    GROUP BY GROUPING SETS ((case_priority, sla_status), ())
    UNION ALL BY NAME
    SELECT 'breaks' AS view_name, primary_break_category AS mix_group, severity AS mix_subgroup, count(*) AS row_count,
           sum(round(absolute_amount_difference * 100)) AS cents,
           count(*) FILTER (severity = 'High') AS high_severity_count
    FROM reconciliation_break_cases
    WHERE break_type ILIKE '%Mismatch%'
    GROUP BY GROUPING SETS ((primary_break_category, severity), ())
    UNION ALL BY NAME
    SELECT 'transactions' AS view_name, count(*) AS row_count, sum(round(amount * 100)) AS cents,
           coalesce(max(rule_based_risk_score), 0) AS max_risk_score
    FROM rule_scoring_job
    WHERE risk_band = 'High' AND amount >= 1500
)
SELECT view_name, coalesce(mix_group, 'All') AS mix_group, coalesce(mix_subgroup, 'All') AS mix_subgroup, row_count,
       coalesce(cents, 0) / 100 AS total_amount, p1_count, breached_count, high_severity_count, max_risk_score
FROM views
