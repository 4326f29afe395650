-- Exact distinct present values per column.
SELECT 'customerID' AS column_name, CAST(count(DISTINCT customerID) AS BIGINT) AS n_distinct FROM telco_accounts
UNION ALL
SELECT 'gender' AS column_name, CAST(count(DISTINCT gender) AS BIGINT) AS n_distinct FROM telco_accounts
UNION ALL
SELECT 'SeniorCitizen' AS column_name, CAST(count(DISTINCT SeniorCitizen) AS BIGINT) AS n_distinct FROM telco_accounts
UNION ALL
SELECT 'Partner' AS column_name, CAST(count(DISTINCT Partner) AS BIGINT) AS n_distinct FROM telco_accounts
UNION ALL
SELECT 'Dependents' AS column_name, CAST(count(DISTINCT Dependents) AS BIGINT) AS n_distinct FROM telco_accounts
UNION ALL
SELECT 'tenure' AS column_name, CAST(count(DISTINCT tenure) AS BIGINT) AS n_distinct FROM telco_accounts
UNION ALL
SELECT 'PhoneService' AS column_name, CAST(count(DISTINCT PhoneService) AS BIGINT) AS n_distinct FROM telco_accounts
UNION ALL
SELECT 'MultipleLines' AS column_name, CAST(count(DISTINCT MultipleLines) AS BIGINT) AS n_distinct FROM telco_accounts
UNION ALL
SELECT 'InternetService' AS column_name, CAST(count(DISTINCT InternetService) AS BIGINT) AS n_distinct FROM telco_accounts
UNION ALL
SELECT 'OnlineSecurity' AS column_name, CAST(count(DISTINCT OnlineSecurity) AS BIGINT) AS n_distinct FROM telco_accounts
UNION ALL
SELECT 'TechSupport' AS column_name, CAST(count(DISTINCT TechSupport) AS BIGINT) AS n_distinct FROM telco_accounts
UNION ALL
SELECT 'StreamingTV' AS column_name, CAST(count(DISTINCT StreamingTV) AS BIGINT) AS n_distinct FROM telco_accounts
UNION ALL
SELECT 'Contract' AS column_name, CAST(count(DISTINCT Contract) AS BIGINT) AS n_distinct FROM telco_accounts
UNION ALL
SELECT 'PaperlessBilling' AS column_name, CAST(count(DISTINCT PaperlessBilling) AS BIGINT) AS n_distinct FROM telco_accounts
UNION ALL
SELECT 'PaymentMethod' AS column_name, CAST(count(DISTINCT PaymentMethod) AS BIGINT) AS n_distinct FROM telco_accounts
UNION ALL
SELECT 'MonthlyCharges' AS column_name, CAST(count(DISTINCT CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END) AS BIGINT) AS n_distinct FROM telco_accounts
UNION ALL
SELECT 'TotalCharges' AS column_name, CAST(count(DISTINCT TotalCharges) AS BIGINT) AS n_distinct FROM telco_accounts
UNION ALL
SELECT 'Churn' AS column_name, CAST(count(DISTINCT Churn) AS BIGINT) AS n_distinct FROM telco_accounts
