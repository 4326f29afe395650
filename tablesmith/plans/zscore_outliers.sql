-- Values more than three sample deviations from their column mean.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges, CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS MonthlyCharges)
  FROM telco_accounts
),
k AS (
SELECT 'tenure' AS column_name, customerID, CAST(tenure AS DOUBLE) AS x FROM a WHERE tenure IS NOT NULL
UNION ALL SELECT 'MonthlyCharges' AS column_name, customerID, CAST(MonthlyCharges AS DOUBLE) AS x FROM a WHERE MonthlyCharges IS NOT NULL
UNION ALL SELECT 'TotalCharges' AS column_name, customerID, CAST(TotalCharges AS DOUBLE) AS x FROM a WHERE TotalCharges IS NOT NULL
),
s AS (SELECT column_name, avg(x) AS m, stddev_samp(x) AS sd FROM k GROUP BY column_name)
SELECT k.column_name, customerID, x AS value, (x - m) / sd AS z FROM k JOIN s USING (column_name)
WHERE sd > 0 AND abs(x - m) > 3 * sd
