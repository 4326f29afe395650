-- Count, mean, sample deviation, extremes and six quantiles of the number columns.
SELECT 'SeniorCitizen' AS column_name, CAST(count(SeniorCitizen) AS BIGINT) AS count, avg(CAST(SeniorCitizen AS DOUBLE)) AS mean,
       stddev_samp(CAST(SeniorCitizen AS DOUBLE)) AS std, CAST(min(SeniorCitizen) AS DOUBLE) AS min, CAST(max(SeniorCitizen) AS DOUBLE) AS max,
       quantile_cont(CAST(SeniorCitizen AS DOUBLE), 0) AS p0, quantile_cont(CAST(SeniorCitizen AS DOUBLE), 0.05) AS p5, quantile_cont(CAST(SeniorCitizen AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(SeniorCitizen AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(SeniorCitizen AS DOUBLE), 0.99) AS p99, quantile_cont(CAST(SeniorCitizen AS DOUBLE), 1) AS p100
FROM telco_accounts
UNION ALL
SELECT 'tenure' AS column_name, CAST(count(tenure) AS BIGINT) AS count, avg(CAST(tenure AS DOUBLE)) AS mean,
       stddev_samp(CAST(tenure AS DOUBLE)) AS std, CAST(min(tenure) AS DOUBLE) AS min, CAST(max(tenure) AS DOUBLE) AS max,
       quantile_cont(CAST(tenure AS DOUBLE), 0) AS p0, quantile_cont(CAST(tenure AS DOUBLE), 0.05) AS p5, quantile_cont(CAST(tenure AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(tenure AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(tenure AS DOUBLE), 0.99) AS p99, quantile_cont(CAST(tenure AS DOUBLE), 1) AS p100
FROM telco_accounts
UNION ALL
SELECT 'MonthlyCharges' AS column_name, CAST(count(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END) AS BIGINT) AS count, avg(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE)) AS mean,
       stddev_samp(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE)) AS std, CAST(min(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END) AS DOUBLE) AS min, CAST(max(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END) AS DOUBLE) AS max,
       quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0) AS p0, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.05) AS p5, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.99) AS p99, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 1) AS p100
FROM telco_accounts
