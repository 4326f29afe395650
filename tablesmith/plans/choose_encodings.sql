-- Label encoding for two-valued non-numeric columns, one-hot for 3 to 10 values.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges, CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS MonthlyCharges)
  FROM telco_accounts
),
d AS (
SELECT 1 AS position, 'customerID' AS column_name, 'string' AS dtype, CAST(count(DISTINCT customerID) AS BIGINT) AS n_distinct FROM a
UNION ALL
SELECT 2 AS position, 'gender' AS column_name, 'string' AS dtype, CAST(count(DISTINCT gender) AS BIGINT) AS n_distinct FROM a
UNION ALL
SELECT 3 AS position, 'SeniorCitizen' AS column_name, 'bigint' AS dtype, CAST(count(DISTINCT SeniorCitizen) AS BIGINT) AS n_distinct FROM a
UNION ALL
SELECT 4 AS position, 'Partner' AS column_name, 'string' AS dtype, CAST(count(DISTINCT Partner) AS BIGINT) AS n_distinct FROM a
UNION ALL
SELECT 5 AS position, 'Dependents' AS column_name, 'string' AS dtype, CAST(count(DISTINCT Dependents) AS BIGINT) AS n_distinct FROM a
UNION ALL
SELECT 6 AS position, 'tenure' AS column_name, 'bigint' AS dtype, CAST(count(DISTINCT tenure) AS BIGINT) AS n_distinct FROM a
UNION ALL
SELECT 7 AS position, 'PhoneService' AS column_name, 'string' AS dtype, CAST(count(DISTINCT PhoneService) AS BIGINT) AS n_distinct FROM a
UNION ALL
SELECT 8 AS position, 'MultipleLines' AS column_name, 'string' AS dtype, CAST(count(DISTINCT MultipleLines) AS BIGINT) AS n_distinct FROM a
UNION ALL
SELECT 9 AS position, 'InternetService' AS column_name, 'string' AS dtype, CAST(count(DISTINCT InternetService) AS BIGINT) AS n_distinct FROM a
UNION ALL
SELECT 10 AS position, 'OnlineSecurity' AS column_name, 'string' AS dtype, CAST(count(DISTINCT OnlineSecurity) AS BIGINT) AS n_distinct FROM a
UNION ALL
SELECT 11 AS position, 'TechSupport' AS column_name, 'string' AS dtype, CAST(count(DISTINCT TechSupport) AS BIGINT) AS n_distinct FROM a
UNION ALL
SELECT 12 AS position, 'StreamingTV' AS column_name, 'string' AS dtype, CAST(count(DISTINCT StreamingTV) AS BIGINT) AS n_distinct FROM a
UNION ALL
SELECT 13 AS position, 'Contract' AS column_name, 'string' AS dtype, CAST(count(DISTINCT Contract) AS BIGINT) AS n_distinct FROM a
UNION ALL
SELECT 14 AS position, 'PaperlessBilling' AS column_name, 'boolean' AS dtype, CAST(count(DISTINCT PaperlessBilling) AS BIGINT) AS n_distinct FROM a
UNION ALL
SELECT 15 AS position, 'PaymentMethod' AS column_name, 'string' AS dtype, CAST(count(DISTINCT PaymentMethod) AS BIGINT) AS n_distinct FROM a
UNION ALL
SELECT 16 AS position, 'MonthlyCharges' AS column_name, 'double' AS dtype, CAST(count(DISTINCT MonthlyCharges) AS BIGINT) AS n_distinct FROM a
UNION ALL
SELECT 17 AS position, 'TotalCharges' AS column_name, 'double' AS dtype, CAST(count(DISTINCT TotalCharges) AS BIGINT) AS n_distinct FROM a
UNION ALL
SELECT 18 AS position, 'Churn' AS column_name, 'string' AS dtype, CAST(count(DISTINCT Churn) AS BIGINT) AS n_distinct FROM a
)
SELECT column_name, n_distinct,
       CASE WHEN dtype IN ('string', 'boolean') AND n_distinct = 2 THEN 'label'
            WHEN n_distinct BETWEEN 3 AND 10 THEN 'one_hot' ELSE 'none' END AS encoding
FROM d
