SELECT status, severity,
       CASE WHEN check_id IN ('DQ001', 'DQ006', 'DQ024') THEN 'completeness'
            WHEN check_id BETWEEN 'DQ002' AND 'DQ005' THEN 'uniqueness'
            WHEN check_id BETWEEN 'DQ010' AND 'DQ015' OR check_id = 'DQ017' THEN 'referential_integrity'
            WHEN check_id = 'DQ020' THEN 'controlled_break_detection' ELSE 'validity' END AS check_type,
       count(*) AS check_count, sum(failure_count)::BIGINT AS total_failure_count
FROM data_quality_job
GROUP BY ALL
