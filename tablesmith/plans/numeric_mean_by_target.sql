-- Mean of each numeric-role column for leavers and stayers.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges, CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS MonthlyCharges)
  FROM telco_accounts
),
v AS (
SELECT CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS churn, 'tenure' AS column_name, CAST(tenure AS DOUBLE) AS x FROM a
UNION ALL
SELECT CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS churn, 'MonthlyCharges' AS column_name, CAST(MonthlyCharges AS DOUBLE) AS x FROM a
UNION ALL
SELECT CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS churn, 'TotalCharges' AS column_name, CAST(TotalCharges AS DOUBLE) AS x FROM a
)
SELECT CAST(churn AS BIGINT) AS churn, column_name, avg(x) AS mean FROM v WHERE churn IS NOT NULL GROUP BY churn, column_name
