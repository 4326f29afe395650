-- Share of labelled customers who left, per contract type.
SELECT Contract, CAST(count(Churn) AS BIGINT) AS n,
       avg(CASE WHEN Churn = 'Yes' THEN 1.0 WHEN Churn IS NOT NULL THEN 0.0 END) AS churn_rate
FROM telco_accounts WHERE Contract IS NOT NULL GROUP BY Contract
