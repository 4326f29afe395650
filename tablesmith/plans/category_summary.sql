-- Count and percentage of all rows of each value of the categorical columns.
WITH v AS (
SELECT 'gender' AS column_name, gender AS value FROM telco_accounts
UNION ALL
SELECT 'SeniorCitizen' AS column_name, CAST(SeniorCitizen AS VARCHAR) AS value FROM telco_accounts
UNION ALL
SELECT 'Partner' AS column_name, Partner AS value FROM telco_accounts
UNION ALL
SELECT 'Dependents' AS column_name, Dependents AS value FROM telco_accounts
UNION ALL
SELECT 'PhoneService' AS column_name, PhoneService AS value FROM telco_accounts
UNION ALL
SELECT 'MultipleLines' AS column_name, MultipleLines AS value FROM telco_accounts
UNION ALL
SELECT 'InternetService' AS column_name, InternetService AS value FROM telco_accounts
UNION ALL
SELECT 'OnlineSecurity' AS column_name, OnlineSecurity AS value FROM telco_accounts
UNION ALL
SELECT 'TechSupport' AS column_name, TechSupport AS value FROM telco_accounts
UNION ALL
SELECT 'StreamingTV' AS column_name, StreamingTV AS value FROM telco_accounts
UNION ALL
SELECT 'Contract' AS column_name, Contract AS value FROM telco_accounts
UNION ALL
SELECT 'PaperlessBilling' AS column_name, CAST(PaperlessBilling AS VARCHAR) AS value FROM telco_accounts
UNION ALL
SELECT 'PaymentMethod' AS column_name, PaymentMethod AS value FROM telco_accounts
UNION ALL
SELECT 'Churn' AS column_name, Churn AS value FROM telco_accounts
)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS count,
       100.0 * count(*) / (SELECT count(*) FROM telco_accounts) AS ratio
FROM v WHERE value IS NOT NULL
GROUP BY column_name, value
