SELECT explanation_priority, main_trigger,
       CASE explanation_priority WHEN 'P1' THEN 'Enhanced Financial Crime Review'
            WHEN 'P2' THEN 'Financial Crime Analyst Review' WHEN 'P3' THEN 'Operations Risk Review'
            ELSE 'No Immediate Review' END AS review_queue,
       count(*) AS alert_count,
       round(sum(round(combined_explanation_score * 100)) / count(*)) / 100 AS average_combined_score,
       sum(round(amount * 100)) / 100 AS total_amount
FROM explained_transactions
GROUP BY ALL
