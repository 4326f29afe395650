-- Numeric-role columns centred on the median and divided by the interquartile range.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges, CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS MonthlyCharges)
  FROM telco_accounts
),
st AS (
SELECT 'tenure' AS column_name, quantile_cont(CAST(tenure AS DOUBLE), 0.5) AS s, quantile_cont(CAST(tenure AS DOUBLE), 0.75) - quantile_cont(CAST(tenure AS DOUBLE), 0.25) AS d FROM a
UNION ALL
SELECT 'MonthlyCharges' AS column_name, quantile_cont(CAST(MonthlyCharges AS DOUBLE), 0.5) AS s, quantile_cont(CAST(MonthlyCharges AS DOUBLE), 0.75) - quantile_cont(CAST(MonthlyCharges AS DOUBLE), 0.25) AS d FROM a
UNION ALL
SELECT 'TotalCharges' AS column_name, quantile_cont(CAST(TotalCharges AS DOUBLE), 0.5) AS s, quantile_cont(CAST(TotalCharges AS DOUBLE), 0.75) - quantile_cont(CAST(TotalCharges AS DOUBLE), 0.25) AS d FROM a
)
SELECT customerID, (CAST(tenure AS DOUBLE) - (SELECT s FROM st WHERE column_name = 'tenure')) / (SELECT CASE WHEN d = 0 THEN 1.0 ELSE d END FROM st WHERE column_name = 'tenure') AS tenure, (CAST(MonthlyCharges AS DOUBLE) - (SELECT s FROM st WHERE column_name = 'MonthlyCharges')) / (SELECT CASE WHEN d = 0 THEN 1.0 ELSE d END FROM st WHERE column_name = 'MonthlyCharges') AS MonthlyCharges, (CAST(TotalCharges AS DOUBLE) - (SELECT s FROM st WHERE column_name = 'TotalCharges')) / (SELECT CASE WHEN d = 0 THEN 1.0 ELSE d END FROM st WHERE column_name = 'TotalCharges') AS TotalCharges
FROM a
