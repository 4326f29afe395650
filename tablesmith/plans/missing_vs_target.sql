-- Churn rate and labelled count split by whether each column with gaps is missing.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges)
  FROM telco_accounts
),
v AS (
SELECT 'customerID' AS column_name, CASE WHEN customerID IS NULL THEN 1 ELSE 0 END AS flag, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM a
UNION ALL
SELECT 'gender' AS column_name, CASE WHEN gender IS NULL THEN 1 ELSE 0 END AS flag, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM a
UNION ALL
SELECT 'SeniorCitizen' AS column_name, CASE WHEN SeniorCitizen IS NULL THEN 1 ELSE 0 END AS flag, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM a
UNION ALL
SELECT 'Partner' AS column_name, CASE WHEN Partner IS NULL THEN 1 ELSE 0 END AS flag, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM a
UNION ALL
SELECT 'Dependents' AS column_name, CASE WHEN Dependents IS NULL THEN 1 ELSE 0 END AS flag, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM a
UNION ALL
SELECT 'tenure' AS column_name, CASE WHEN tenure IS NULL THEN 1 ELSE 0 END AS flag, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM a
UNION ALL
SELECT 'PhoneService' AS column_name, CASE WHEN PhoneService IS NULL THEN 1 ELSE 0 END AS flag, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM a
UNION ALL
SELECT 'MultipleLines' AS column_name, CASE WHEN MultipleLines IS NULL THEN 1 ELSE 0 END AS flag, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM a
UNION ALL
SELECT 'InternetService' AS column_name, CASE WHEN InternetService IS NULL THEN 1 ELSE 0 END AS flag, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM a
UNION ALL
SELECT 'OnlineSecurity' AS column_name, CASE WHEN OnlineSecurity IS NULL THEN 1 ELSE 0 END AS flag, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM a
UNION ALL
SELECT 'TechSupport' AS column_name, CASE WHEN TechSupport IS NULL THEN 1 ELSE 0 END AS flag, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM a
UNION ALL
SELECT 'StreamingTV' AS column_name, CASE WHEN StreamingTV IS NULL THEN 1 ELSE 0 END AS flag, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM a
UNION ALL
SELECT 'Contract' AS column_name, CASE WHEN Contract IS NULL THEN 1 ELSE 0 END AS flag, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM a
UNION ALL
SELECT 'PaperlessBilling' AS column_name, CASE WHEN PaperlessBilling IS NULL THEN 1 ELSE 0 END AS flag, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM a
UNION ALL
SELECT 'PaymentMethod' AS column_name, CASE WHEN PaymentMethod IS NULL THEN 1 ELSE 0 END AS flag, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM a
UNION ALL
SELECT 'MonthlyCharges' AS column_name, CASE WHEN (MonthlyCharges IS NULL OR isnan(MonthlyCharges)) THEN 1 ELSE 0 END AS flag, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM a
UNION ALL
SELECT 'TotalCharges' AS column_name, CASE WHEN (TotalCharges IS NULL OR isnan(TotalCharges)) THEN 1 ELSE 0 END AS flag, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y FROM a
),
g AS (SELECT column_name, CAST(flag AS BIGINT) AS flag, avg(y) AS target_mean, CAST(count(y) AS BIGINT) AS count FROM v GROUP BY column_name, flag)
SELECT * FROM g WHERE column_name IN (SELECT column_name FROM g WHERE flag = 1)
