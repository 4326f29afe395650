-- Churn rate per tenure year, price tier and total-charge band.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges)
  FROM telco_accounts
),
b AS (
  SELECT CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y, CAST(CASE WHEN tenure <= 12 THEN 1 WHEN tenure <= 24 THEN 2 WHEN tenure <= 36 THEN 3 WHEN tenure <= 48 THEN 4 WHEN tenure <= 60 THEN 5 WHEN tenure <= 72 THEN 6 END AS VARCHAR) AS tenure_year, CASE WHEN isnan(MonthlyCharges) THEN NULL WHEN MonthlyCharges <= 30 THEN 'Basic Plan' WHEN MonthlyCharges <= 60 THEN 'Advanced Plan' WHEN MonthlyCharges <= 100 THEN 'Premium Plan' WHEN MonthlyCharges > 100 THEN 'Executive Plan' END AS plan_tier, CASE WHEN TotalCharges <= 3000 THEN 'Total Charges Beetween 0 and 3000' WHEN TotalCharges <= 6000 THEN 'Total Charges Beetween 3000 and 6000' ELSE 'Total Charges greater than 6000' END AS total_charge_band FROM a
),
v AS (
  SELECT 'tenure_year' AS band, tenure_year AS value, y FROM b
  UNION ALL SELECT 'plan_tier', plan_tier, y FROM b
  UNION ALL SELECT 'total_charge_band', total_charge_band, y FROM b
)
SELECT band, value, CAST(count(y) AS BIGINT) AS n, avg(y) AS churn_rate FROM v WHERE value IS NOT NULL GROUP BY band, value
