-- checks_by_status: How many checks passed, warned, failed or could not run.
SELECT status, sum(check_count) AS check_count FROM vw_data_quality_summary GROUP BY ALL ORDER BY ALL;

-- quality_scorecard: Checks and failures by status, severity and kind of check.
SELECT * FROM vw_data_quality_summary ORDER BY ALL;

-- checks_needing_attention: Every check that did not pass, the worst first.
SELECT * FROM data_quality_results
WHERE status <> 'PASS'
ORDER BY array_position(array('FAIL', 'ERROR', 'WARN'), status), failure_count DESC, check_id;

-- critical_checks: The outcome of every critical check.
SELECT * FROM data_quality_results WHERE severity = 'Critical' ORDER BY status, check_id;

-- integrity_checks: The outcome of every check that ids exist in their master table.
SELECT * FROM data_quality_results WHERE check_type = 'referential_integrity' ORDER BY status, check_id;
