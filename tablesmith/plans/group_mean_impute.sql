-- Missing total charges filled with the mean of the gender group.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges)
  FROM telco_accounts
),
g AS (SELECT gender, avg(TotalCharges) AS m FROM a WHERE gender IS NOT NULL GROUP BY gender)
SELECT customerID, a.gender, coalesce(TotalCharges, g.m) AS TotalCharges FROM a LEFT JOIN g ON a.gender = g.gender
