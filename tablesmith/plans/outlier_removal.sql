-- Raw rows none of whose values lies outside its fences.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges, CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS MonthlyCharges)
  FROM telco_accounts
),
v AS (
SELECT 'tenure' AS column_name, 1 AS position, CAST(tenure AS DOUBLE) AS x FROM a
UNION ALL SELECT 'MonthlyCharges' AS column_name, 2 AS position, CAST(MonthlyCharges AS DOUBLE) AS x FROM a
UNION ALL SELECT 'TotalCharges' AS column_name, 3 AS position, CAST(TotalCharges AS DOUBLE) AS x FROM a
),
q AS (
  SELECT column_name, quantile_cont(x, 0.01) AS q1, quantile_cont(x, 0.99) AS q3 FROM v WHERE x IS NOT NULL GROUP BY column_name
),
f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS up FROM q)
SELECT * EXCLUDE (_t, _m) FROM (
  SELECT *, CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS _t, CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS _m FROM telco_accounts
) z
WHERE NOT coalesce(tenure < (SELECT low FROM f WHERE column_name = 'tenure') OR tenure > (SELECT up FROM f WHERE column_name = 'tenure'), false)
  AND NOT coalesce(_m < (SELECT low FROM f WHERE column_name = 'MonthlyCharges') OR _m > (SELECT up FROM f WHERE column_name = 'MonthlyCharges'), false)
  AND NOT coalesce(_t < (SELECT low FROM f WHERE column_name = 'TotalCharges') OR _t > (SELECT up FROM f WHERE column_name = 'TotalCharges'), false)
