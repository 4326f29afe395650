-- Missing payment methods filled with the most common method of the contract type.
WITH c AS (
  SELECT Contract, PaymentMethod, count(*) AS n FROM telco_accounts
  WHERE Contract IS NOT NULL AND PaymentMethod IS NOT NULL GROUP BY Contract, PaymentMethod
),
m AS (SELECT Contract, arg_min(PaymentMethod, (-n, PaymentMethod)) AS mode FROM c GROUP BY Contract)
SELECT customerID, t.Contract, coalesce(t.PaymentMethod, m.mode) AS PaymentMethod
FROM telco_accounts t LEFT JOIN m ON t.Contract = m.Contract
