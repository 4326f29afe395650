-- Missing total charges filled with the mean of the five nearest donors by tenure and monthly charge.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges, CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS MonthlyCharges)
  FROM telco_accounts
),
r AS (SELECT row_number() OVER () AS id, * FROM a),
donor AS (SELECT customerID, CAST(tenure AS DOUBLE) AS t, MonthlyCharges AS m, TotalCharges AS c FROM r
          WHERE tenure IS NOT NULL AND MonthlyCharges IS NOT NULL AND TotalCharges IS NOT NULL),
want AS (SELECT id, CAST(tenure AS DOUBLE) AS t, MonthlyCharges AS m FROM r
         WHERE tenure IS NOT NULL AND MonthlyCharges IS NOT NULL AND TotalCharges IS NULL),
pairs AS (
  SELECT w.id, d.c, row_number() OVER (PARTITION BY w.id ORDER BY sqrt((w.t - d.t) ^ 2 + (w.m - d.m) ^ 2), d.customerID, d.c) AS rn
  FROM want w CROSS JOIN donor d
),
fill AS (SELECT id, avg(c) AS v FROM pairs WHERE rn <= 5 GROUP BY id)
SELECT customerID, coalesce(TotalCharges, fill.v) AS TotalCharges FROM r LEFT JOIN fill ON r.id = fill.id
