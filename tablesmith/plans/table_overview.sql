-- Type, missing count and, for numbers, spread and quantiles of every column.
SELECT CAST(1 AS INTEGER) AS position, 'customerID' AS column_name, 'string' AS dtype, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE customerID IS NULL) AS BIGINT) AS n_missing, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p5, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p95, CAST(NULL AS DOUBLE) AS p99, CAST(NULL AS DOUBLE) AS max
FROM telco_accounts
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'gender' AS column_name, 'string' AS dtype, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS n_missing, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p5, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p95, CAST(NULL AS DOUBLE) AS p99, CAST(NULL AS DOUBLE) AS max
FROM telco_accounts
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'SeniorCitizen' AS column_name, 'bigint' AS dtype, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE SeniorCitizen IS NULL) AS BIGINT) AS n_missing, avg(CAST(SeniorCitizen AS DOUBLE)) AS mean, stddev_samp(CAST(SeniorCitizen AS DOUBLE)) AS std, min(CAST(SeniorCitizen AS DOUBLE)) AS min, quantile_cont(CAST(SeniorCitizen AS DOUBLE), 0.05) AS p5, quantile_cont(CAST(SeniorCitizen AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(SeniorCitizen AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(SeniorCitizen AS DOUBLE), 0.99) AS p99, max(CAST(SeniorCitizen AS DOUBLE)) AS max
FROM telco_accounts
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'Partner' AS column_name, 'string' AS dtype, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE Partner IS NULL) AS BIGINT) AS n_missing, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p5, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p95, CAST(NULL AS DOUBLE) AS p99, CAST(NULL AS DOUBLE) AS max
FROM telco_accounts
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'Dependents' AS column_name, 'string' AS dtype, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE Dependents IS NULL) AS BIGINT) AS n_missing, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p5, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p95, CAST(NULL AS DOUBLE) AS p99, CAST(NULL AS DOUBLE) AS max
FROM telco_accounts
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'tenure' AS column_name, 'bigint' AS dtype, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE tenure IS NULL) AS BIGINT) AS n_missing, avg(CAST(tenure AS DOUBLE)) AS mean, stddev_samp(CAST(tenure AS DOUBLE)) AS std, min(CAST(tenure AS DOUBLE)) AS min, quantile_cont(CAST(tenure AS DOUBLE), 0.05) AS p5, quantile_cont(CAST(tenure AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(tenure AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(tenure AS DOUBLE), 0.99) AS p99, max(CAST(tenure AS DOUBLE)) AS max
FROM telco_accounts
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'PhoneService' AS column_name, 'string' AS dtype, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE PhoneService IS NULL) AS BIGINT) AS n_missing, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p5, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p95, CAST(NULL AS DOUBLE) AS p99, CAST(NULL AS DOUBLE) AS max
FROM telco_accounts
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'MultipleLines' AS column_name, 'string' AS dtype, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE MultipleLines IS NULL) AS BIGINT) AS n_missing, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p5, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p95, CAST(NULL AS DOUBLE) AS p99, CAST(NULL AS DOUBLE) AS max
FROM telco_accounts
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'InternetService' AS column_name, 'string' AS dtype, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE InternetService IS NULL) AS BIGINT) AS n_missing, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p5, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p95, CAST(NULL AS DOUBLE) AS p99, CAST(NULL AS DOUBLE) AS max
FROM telco_accounts
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'OnlineSecurity' AS column_name, 'string' AS dtype, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE OnlineSecurity IS NULL) AS BIGINT) AS n_missing, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p5, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p95, CAST(NULL AS DOUBLE) AS p99, CAST(NULL AS DOUBLE) AS max
FROM telco_accounts
UNION ALL
SELECT CAST(11 AS INTEGER) AS position, 'TechSupport' AS column_name, 'string' AS dtype, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE TechSupport IS NULL) AS BIGINT) AS n_missing, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p5, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p95, CAST(NULL AS DOUBLE) AS p99, CAST(NULL AS DOUBLE) AS max
FROM telco_accounts
UNION ALL
SELECT CAST(12 AS INTEGER) AS position, 'StreamingTV' AS column_name, 'string' AS dtype, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE StreamingTV IS NULL) AS BIGINT) AS n_missing, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p5, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p95, CAST(NULL AS DOUBLE) AS p99, CAST(NULL AS DOUBLE) AS max
FROM telco_accounts
UNION ALL
SELECT CAST(13 AS INTEGER) AS position, 'Contract' AS column_name, 'string' AS dtype, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE Contract IS NULL) AS BIGINT) AS n_missing, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p5, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p95, CAST(NULL AS DOUBLE) AS p99, CAST(NULL AS DOUBLE) AS max
FROM telco_accounts
UNION ALL
SELECT CAST(14 AS INTEGER) AS position, 'PaperlessBilling' AS column_name, 'boolean' AS dtype, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE PaperlessBilling IS NULL) AS BIGINT) AS n_missing, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p5, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p95, CAST(NULL AS DOUBLE) AS p99, CAST(NULL AS DOUBLE) AS max
FROM telco_accounts
UNION ALL
SELECT CAST(15 AS INTEGER) AS position, 'PaymentMethod' AS column_name, 'string' AS dtype, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE PaymentMethod IS NULL) AS BIGINT) AS n_missing, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p5, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p95, CAST(NULL AS DOUBLE) AS p99, CAST(NULL AS DOUBLE) AS max
FROM telco_accounts
UNION ALL
SELECT CAST(16 AS INTEGER) AS position, 'MonthlyCharges' AS column_name, 'double' AS dtype, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE (MonthlyCharges IS NULL OR isnan(MonthlyCharges))) AS BIGINT) AS n_missing, avg(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE)) AS std, min(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.05) AS p5, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.99) AS p99, max(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE)) AS max
FROM telco_accounts
UNION ALL
SELECT CAST(17 AS INTEGER) AS position, 'TotalCharges' AS column_name, 'string' AS dtype, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE TotalCharges IS NULL) AS BIGINT) AS n_missing, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p5, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p95, CAST(NULL AS DOUBLE) AS p99, CAST(NULL AS DOUBLE) AS max
FROM telco_accounts
UNION ALL
SELECT CAST(18 AS INTEGER) AS position, 'Churn' AS column_name, 'string' AS dtype, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE Churn IS NULL) AS BIGINT) AS n_missing, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p5, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p95, CAST(NULL AS DOUBLE) AS p99, CAST(NULL AS DOUBLE) AS max
FROM telco_accounts
