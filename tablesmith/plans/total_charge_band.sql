-- Three named total-charge ranges; a missing total falls in the top range.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges)
  FROM telco_accounts
)
SELECT customerID, TotalCharges,
       CASE WHEN TotalCharges <= 3000 THEN 'Total Charges Beetween 0 and 3000'
            WHEN TotalCharges <= 6000 THEN 'Total Charges Beetween 3000 and 6000'
            ELSE 'Total Charges greater than 6000' END AS seperated_total_charges
FROM a
