-- Columns with missing values: count and percentage (two places, ties to even).
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges)
  FROM telco_accounts
),
m AS (
SELECT 1 AS position, 'customerID' AS column_name, count(*) FILTER (WHERE customerID IS NULL) AS n FROM a
UNION ALL
SELECT 2 AS position, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS n FROM a
UNION ALL
SELECT 3 AS position, 'SeniorCitizen' AS column_name, count(*) FILTER (WHERE SeniorCitizen IS NULL) AS n FROM a
UNION ALL
SELECT 4 AS position, 'Partner' AS column_name, count(*) FILTER (WHERE Partner IS NULL) AS n FROM a
UNION ALL
SELECT 5 AS position, 'Dependents' AS column_name, count(*) FILTER (WHERE Dependents IS NULL) AS n FROM a
UNION ALL
SELECT 6 AS position, 'tenure' AS column_name, count(*) FILTER (WHERE tenure IS NULL) AS n FROM a
UNION ALL
SELECT 7 AS position, 'PhoneService' AS column_name, count(*) FILTER (WHERE PhoneService IS NULL) AS n FROM a
UNION ALL
SELECT 8 AS position, 'MultipleLines' AS column_name, count(*) FILTER (WHERE MultipleLines IS NULL) AS n FROM a
UNION ALL
SELECT 9 AS position, 'InternetService' AS column_name, count(*) FILTER (WHERE InternetService IS NULL) AS n FROM a
UNION ALL
SELECT 10 AS position, 'OnlineSecurity' AS column_name, count(*) FILTER (WHERE OnlineSecurity IS NULL) AS n FROM a
UNION ALL
SELECT 11 AS position, 'TechSupport' AS column_name, count(*) FILTER (WHERE TechSupport IS NULL) AS n FROM a
UNION ALL
SELECT 12 AS position, 'StreamingTV' AS column_name, count(*) FILTER (WHERE StreamingTV IS NULL) AS n FROM a
UNION ALL
SELECT 13 AS position, 'Contract' AS column_name, count(*) FILTER (WHERE Contract IS NULL) AS n FROM a
UNION ALL
SELECT 14 AS position, 'PaperlessBilling' AS column_name, count(*) FILTER (WHERE PaperlessBilling IS NULL) AS n FROM a
UNION ALL
SELECT 15 AS position, 'PaymentMethod' AS column_name, count(*) FILTER (WHERE PaymentMethod IS NULL) AS n FROM a
UNION ALL
SELECT 16 AS position, 'MonthlyCharges' AS column_name, count(*) FILTER (WHERE (MonthlyCharges IS NULL OR isnan(MonthlyCharges))) AS n FROM a
UNION ALL
SELECT 17 AS position, 'TotalCharges' AS column_name, count(*) FILTER (WHERE (TotalCharges IS NULL OR isnan(TotalCharges))) AS n FROM a
UNION ALL
SELECT 18 AS position, 'Churn' AS column_name, count(*) FILTER (WHERE Churn IS NULL) AS n FROM a
)
SELECT column_name, CAST(n AS BIGINT) AS n_miss, round_even(100.0 * n / (SELECT count(*) FROM telco_accounts) * 100, 0) / 100 AS ratio
FROM m WHERE n > 0
