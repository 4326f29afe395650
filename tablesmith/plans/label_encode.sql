-- Churn values coded 0 to k-1 in sorted order.
WITH v AS (SELECT Churn, CAST(row_number() OVER (ORDER BY Churn) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT Churn FROM telco_accounts WHERE Churn IS NOT NULL))
SELECT customerID, t.Churn, v.code AS churn_code FROM telco_accounts t LEFT JOIN v ON t.Churn = v.Churn
