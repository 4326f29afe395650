-- Label (1 Yes, 0 No) and every column but the code and the target.
SELECT CAST(CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS BIGINT) AS label, * EXCLUDE (customerID, Churn)
FROM telco_accounts
