-- Paperless billing as 0/1.
SELECT customerID, CAST(PaperlessBilling AS BIGINT) AS PaperlessBilling FROM telco_accounts
