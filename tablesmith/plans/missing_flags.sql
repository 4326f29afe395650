-- 0/1 missing flags for tenure and both charges.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges)
  FROM telco_accounts
)
SELECT customerID, CAST(tenure IS NULL AS BIGINT) AS tenure_NA_FLAG,
       CAST(MonthlyCharges IS NULL OR isnan(MonthlyCharges) AS BIGINT) AS MonthlyCharges_NA_FLAG,
       CAST(TotalCharges IS NULL AS BIGINT) AS TotalCharges_NA_FLAG
FROM a
