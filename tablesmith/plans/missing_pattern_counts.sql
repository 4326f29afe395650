-- Row count per combination of missing flags over five columns.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges)
  FROM telco_accounts
)
SELECT gender IS NULL AS gender_missing, tenure IS NULL AS tenure_missing, (MonthlyCharges IS NULL OR isnan(MonthlyCharges)) AS MonthlyCharges_missing, (TotalCharges IS NULL OR isnan(TotalCharges)) AS TotalCharges_missing, Churn IS NULL AS Churn_missing, CAST(count(*) AS BIGINT) AS n
FROM a GROUP BY ALL
