-- Quartiles, whiskers within 1.5 IQR and the count beyond, per numeric-role column.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges, CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS MonthlyCharges)
  FROM telco_accounts
),
v AS (
SELECT 'tenure' AS column_name, CAST(tenure AS DOUBLE) AS x FROM a WHERE tenure IS NOT NULL
UNION ALL SELECT 'MonthlyCharges' AS column_name, CAST(MonthlyCharges AS DOUBLE) AS x FROM a WHERE MonthlyCharges IS NOT NULL
UNION ALL SELECT 'TotalCharges' AS column_name, CAST(TotalCharges AS DOUBLE) AS x FROM a WHERE TotalCharges IS NOT NULL
),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY column_name),
w AS (
  SELECT v.column_name, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
         max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM v JOIN q USING (column_name) GROUP BY v.column_name
)
SELECT q.column_name, q1, median, q3, whisker_low, whisker_high,
       CAST((SELECT count(*) FROM v WHERE v.column_name = q.column_name AND (x < whisker_low OR x > whisker_high)) AS BIGINT) AS n_beyond
FROM q JOIN w USING (column_name)
