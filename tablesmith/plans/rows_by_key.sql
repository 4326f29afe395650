-- Every row of customers with a row charged above 1000 a month.
SELECT * FROM telco_accounts
WHERE customerID IN (SELECT customerID FROM telco_accounts WHERE MonthlyCharges > 1000 AND NOT isnan(MonthlyCharges))
