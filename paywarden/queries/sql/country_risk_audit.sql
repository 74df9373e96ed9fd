SELECT *,
       CASE WHEN country IN ('Nigeria', 'Turkey') THEN 'High'
            WHEN country IN ('India', 'Pakistan', 'United Arab Emirates') THEN 'Medium' ELSE 'Low' END AS policy_level
FROM (
    SELECT 'Customer' AS entity_type, customer_id AS entity_id, country, country_risk_level AS stored_level
    FROM customers
    UNION ALL
    SELECT 'Merchant', merchant_id, merchant_country, merchant_country_risk_level FROM merchants
)
WHERE stored_level IS DISTINCT FROM policy_level
