-- Numeric-role columns scaled to [0, 1]; a constant column gives 0.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges, CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS MonthlyCharges)
  FROM telco_accounts
),
st AS (
SELECT 'tenure' AS column_name, min(CAST(tenure AS DOUBLE)) AS s, max(CAST(tenure AS DOUBLE)) - min(CAST(tenure AS DOUBLE)) AS d FROM a
UNION ALL
SELECT 'MonthlyCharges' AS column_name, min(CAST(MonthlyCharges AS DOUBLE)) AS s, max(CAST(MonthlyCharges AS DOUBLE)) - min(CAST(MonthlyCharges AS DOUBLE)) AS d FROM a
UNION ALL
SELECT 'TotalCharges' AS column_name, min(CAST(TotalCharges AS DOUBLE)) AS s, max(CAST(TotalCharges AS DOUBLE)) - min(CAST(TotalCharges AS DOUBLE)) AS d FROM a
)
SELECT customerID, CASE WHEN (SELECT d FROM st WHERE column_name = 'tenure') = 0 THEN CASE WHEN tenure IS NOT NULL THEN 0.0 END ELSE (CAST(tenure AS DOUBLE) - (SELECT s FROM st WHERE column_name = 'tenure')) / (SELECT d FROM st WHERE column_name = 'tenure') END AS tenure, CASE WHEN (SELECT d FROM st WHERE column_name = 'MonthlyCharges') = 0 THEN CASE WHEN MonthlyCharges IS NOT NULL THEN 0.0 END ELSE (CAST(MonthlyCharges AS DOUBLE) - (SELECT s FROM st WHERE column_name = 'MonthlyCharges')) / (SELECT d FROM st WHERE column_name = 'MonthlyCharges') END AS MonthlyCharges, CASE WHEN (SELECT d FROM st WHERE column_name = 'TotalCharges') = 0 THEN CASE WHEN TotalCharges IS NOT NULL THEN 0.0 END ELSE (CAST(TotalCharges AS DOUBLE) - (SELECT s FROM st WHERE column_name = 'TotalCharges')) / (SELECT d FROM st WHERE column_name = 'TotalCharges') END AS TotalCharges
FROM a
