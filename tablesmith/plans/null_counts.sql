-- Missing values per column (NaN counts in double columns).
SELECT 'customerID' AS column_name, CAST(count(*) FILTER (WHERE customerID IS NULL) AS BIGINT) AS n_missing FROM telco_accounts
UNION ALL
SELECT 'gender' AS column_name, CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS n_missing FROM telco_accounts
UNION ALL
SELECT 'SeniorCitizen' AS column_name, CAST(count(*) FILTER (WHERE SeniorCitizen IS NULL) AS BIGINT) AS n_missing FROM telco_accounts
UNION ALL
SELECT 'Partner' AS column_name, CAST(count(*) FILTER (WHERE Partner IS NULL) AS BIGINT) AS n_missing FROM telco_accounts
UNION ALL
SELECT 'Dependents' AS column_name, CAST(count(*) FILTER (WHERE Dependents IS NULL) AS BIGINT) AS n_missing FROM telco_accounts
UNION ALL
SELECT 'tenure' AS column_name, CAST(count(*) FILTER (WHERE tenure IS NULL) AS BIGINT) AS n_missing FROM telco_accounts
UNION ALL
SELECT 'PhoneService' AS column_name, CAST(count(*) FILTER (WHERE PhoneService IS NULL) AS BIGINT) AS n_missing FROM telco_accounts
UNION ALL
SELECT 'MultipleLines' AS column_name, CAST(count(*) FILTER (WHERE MultipleLines IS NULL) AS BIGINT) AS n_missing FROM telco_accounts
UNION ALL
SELECT 'InternetService' AS column_name, CAST(count(*) FILTER (WHERE InternetService IS NULL) AS BIGINT) AS n_missing FROM telco_accounts
UNION ALL
SELECT 'OnlineSecurity' AS column_name, CAST(count(*) FILTER (WHERE OnlineSecurity IS NULL) AS BIGINT) AS n_missing FROM telco_accounts
UNION ALL
SELECT 'TechSupport' AS column_name, CAST(count(*) FILTER (WHERE TechSupport IS NULL) AS BIGINT) AS n_missing FROM telco_accounts
UNION ALL
SELECT 'StreamingTV' AS column_name, CAST(count(*) FILTER (WHERE StreamingTV IS NULL) AS BIGINT) AS n_missing FROM telco_accounts
UNION ALL
SELECT 'Contract' AS column_name, CAST(count(*) FILTER (WHERE Contract IS NULL) AS BIGINT) AS n_missing FROM telco_accounts
UNION ALL
SELECT 'PaperlessBilling' AS column_name, CAST(count(*) FILTER (WHERE PaperlessBilling IS NULL) AS BIGINT) AS n_missing FROM telco_accounts
UNION ALL
SELECT 'PaymentMethod' AS column_name, CAST(count(*) FILTER (WHERE PaymentMethod IS NULL) AS BIGINT) AS n_missing FROM telco_accounts
UNION ALL
SELECT 'MonthlyCharges' AS column_name, CAST(count(*) FILTER (WHERE (MonthlyCharges IS NULL OR isnan(MonthlyCharges))) AS BIGINT) AS n_missing FROM telco_accounts
UNION ALL
SELECT 'TotalCharges' AS column_name, CAST(count(*) FILTER (WHERE TotalCharges IS NULL) AS BIGINT) AS n_missing FROM telco_accounts
UNION ALL
SELECT 'Churn' AS column_name, CAST(count(*) FILTER (WHERE Churn IS NULL) AS BIGINT) AS n_missing FROM telco_accounts
