WITH flags AS (
    SELECT p.line_id, p.transaction_id,
           (count(*) FILTER (c.country <> m.merchant_country) > 0)::INT AS cross_border_flag,
           bool_or(p.amount > 1500)::INT AS high_amount_flag,
           bool_or(hour(p.transaction_timestamp) < 5)::INT AS unusual_hour_flag,
           (count(*) FILTER (m.high_risk_category_flag = 1) > 0)::INT AS high_risk_category_flag,
           (count(*) FILTER ('High' IN (c.country_risk_level, m.merchant_country_risk_level)) > 0)::INT
               AS high_risk_country_flag,
           (count(*) FILTER (c.kyc_status = 'Verified') = 0)::INT AS kyc_issue_flag,
           (count(*) FILTER (c.pep_flag = 1) > 0)::INT AS pep_flag
    FROM payment_feed_ingest p
    LEFT JOIN customers c USING (customer_id)
    LEFT JOIN merchants m USING (merchant_id)
    WHERE p.reject_reason IS NULL
    GROUP BY ALL
)
SELECT *,
       (cross_border_flag + high_amount_flag + unusual_hour_flag + high_risk_category_flag + high_risk_country_flag
            + kyc_issue_flag + pep_flag >= 3
        OR (high_amount_flag = 1 AND high_risk_category_flag = 1)
        OR (pep_flag = 1 AND cross_border_flag = 1))::INT AS suspicious_label
FROM flags
