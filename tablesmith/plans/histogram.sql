-- Counts in ten equal-width bins between minimum and maximum, empty bins included.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges, CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS MonthlyCharges)
  FROM telco_accounts
),
v AS (
SELECT 'tenure' AS column_name, CAST(tenure AS DOUBLE) AS x FROM a WHERE tenure IS NOT NULL
UNION ALL
SELECT 'MonthlyCharges' AS column_name, CAST(MonthlyCharges AS DOUBLE) AS x FROM a WHERE MonthlyCharges IS NOT NULL
UNION ALL
SELECT 'TotalCharges' AS column_name, CAST(TotalCharges AS DOUBLE) AS x FROM a WHERE TotalCharges IS NOT NULL
),
e AS (
  SELECT column_name,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v GROUP BY column_name
),
w AS (SELECT column_name, lo, (hi - lo) / 10 AS w FROM e),
c AS (
  SELECT v.column_name, least(10, CAST(floor((x - lo) / w) AS INTEGER) + 1) AS bin, count(*) AS n
  FROM v JOIN w USING (column_name) GROUP BY ALL
)
SELECT w.column_name, CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * w AS lower, lo + b.bin * w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM w CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11)) b
LEFT JOIN c ON c.column_name = w.column_name AND c.bin = b.bin
