-- Levels per categorical column; per value its count, share of all rows and churn rate.
WITH v AS (
SELECT 'gender' AS column_name, gender AS value, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM telco_accounts
UNION ALL
SELECT 'SeniorCitizen' AS column_name, CAST(SeniorCitizen AS VARCHAR) AS value, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM telco_accounts
UNION ALL
SELECT 'Partner' AS column_name, Partner AS value, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM telco_accounts
UNION ALL
SELECT 'Dependents' AS column_name, Dependents AS value, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM telco_accounts
UNION ALL
SELECT 'PhoneService' AS column_name, PhoneService AS value, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM telco_accounts
UNION ALL
SELECT 'MultipleLines' AS column_name, MultipleLines AS value, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM telco_accounts
UNION ALL
SELECT 'InternetService' AS column_name, InternetService AS value, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM telco_accounts
UNION ALL
SELECT 'OnlineSecurity' AS column_name, OnlineSecurity AS value, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM telco_accounts
UNION ALL
SELECT 'TechSupport' AS column_name, TechSupport AS value, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM telco_accounts
UNION ALL
SELECT 'StreamingTV' AS column_name, StreamingTV AS value, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM telco_accounts
UNION ALL
SELECT 'Contract' AS column_name, Contract AS value, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM telco_accounts
UNION ALL
SELECT 'PaperlessBilling' AS column_name, CAST(PaperlessBilling AS VARCHAR) AS value, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM telco_accounts
UNION ALL
SELECT 'PaymentMethod' AS column_name, PaymentMethod AS value, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM telco_accounts
),
g AS (
  SELECT column_name, value, count(*) AS n, avg(y) AS target_mean FROM v WHERE value IS NOT NULL GROUP BY column_name, value
)
SELECT column_name, CAST(count(*) OVER (PARTITION BY column_name) AS BIGINT) AS n_levels, value, CAST(n AS BIGINT) AS count,
       n / (SELECT count(*) FROM telco_accounts) AS ratio, target_mean
FROM g
