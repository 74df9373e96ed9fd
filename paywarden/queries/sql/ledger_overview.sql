SELECT 'file_a' AS file_name, count(*) AS row_count, sum(round(amount * 100)) / 100 AS total_amount
FROM reconciliation_file_a
UNION ALL
SELECT 'file_b', count(*), sum(round(amount * 100)) / 100 FROM reconciliation_file_b
