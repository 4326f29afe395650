-- Count, mean, sample deviation, extremes and twelve quantiles of the numeric-role columns.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges, CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS MonthlyCharges)
  FROM telco_accounts
)
SELECT 'tenure' AS column_name, CAST(count(tenure) AS BIGINT) AS count, avg(CAST(tenure AS DOUBLE)) AS mean,
       stddev_samp(CAST(tenure AS DOUBLE)) AS std, CAST(min(tenure) AS DOUBLE) AS min, CAST(max(tenure) AS DOUBLE) AS max,
       quantile_cont(CAST(tenure AS DOUBLE), 0.05) AS p05, quantile_cont(CAST(tenure AS DOUBLE), 0.1) AS p10, quantile_cont(CAST(tenure AS DOUBLE), 0.2) AS p20, quantile_cont(CAST(tenure AS DOUBLE), 0.3) AS p30, quantile_cont(CAST(tenure AS DOUBLE), 0.4) AS p40, quantile_cont(CAST(tenure AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(tenure AS DOUBLE), 0.6) AS p60, quantile_cont(CAST(tenure AS DOUBLE), 0.7) AS p70, quantile_cont(CAST(tenure AS DOUBLE), 0.8) AS p80, quantile_cont(CAST(tenure AS DOUBLE), 0.9) AS p90, quantile_cont(CAST(tenure AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(tenure AS DOUBLE), 0.99) AS p99
FROM a
UNION ALL
SELECT 'MonthlyCharges' AS column_name, CAST(count(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END) AS BIGINT) AS count, avg(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE)) AS mean,
       stddev_samp(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE)) AS std, CAST(min(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END) AS DOUBLE) AS min, CAST(max(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END) AS DOUBLE) AS max,
       quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.05) AS p05, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.1) AS p10, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.2) AS p20, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.3) AS p30, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.4) AS p40, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.6) AS p60, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.7) AS p70, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.8) AS p80, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.9) AS p90, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS DOUBLE), 0.99) AS p99
FROM a
UNION ALL
SELECT 'TotalCharges' AS column_name, CAST(count(CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END) AS BIGINT) AS count, avg(CAST(CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END AS DOUBLE)) AS mean,
       stddev_samp(CAST(CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END AS DOUBLE)) AS std, CAST(min(CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END) AS DOUBLE) AS min, CAST(max(CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END) AS DOUBLE) AS max,
       quantile_cont(CAST(CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END AS DOUBLE), 0.05) AS p05, quantile_cont(CAST(CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END AS DOUBLE), 0.1) AS p10, quantile_cont(CAST(CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END AS DOUBLE), 0.2) AS p20, quantile_cont(CAST(CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END AS DOUBLE), 0.3) AS p30, quantile_cont(CAST(CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END AS DOUBLE), 0.4) AS p40, quantile_cont(CAST(CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END AS DOUBLE), 0.6) AS p60, quantile_cont(CAST(CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END AS DOUBLE), 0.7) AS p70, quantile_cont(CAST(CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END AS DOUBLE), 0.8) AS p80, quantile_cont(CAST(CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END AS DOUBLE), 0.9) AS p90, quantile_cont(CAST(CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END AS DOUBLE), 0.99) AS p99
FROM a
