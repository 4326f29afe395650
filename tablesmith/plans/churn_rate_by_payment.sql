-- Share of customers who left per payment method; methods of under 1% of all rows are merged.
WITH size AS (SELECT PaymentMethod, count(*) / (SELECT count(*) FROM telco_accounts) AS share FROM telco_accounts GROUP BY PaymentMethod),
merged AS (SELECT CASE WHEN share < 0.01 THEN 'Rare' ELSE a.PaymentMethod END AS PaymentMethod, Churn FROM telco_accounts a JOIN size USING (PaymentMethod))
SELECT PaymentMethod, count(Churn) AS n, avg(CASE WHEN Churn = 'Yes' THEN 1.0 WHEN Churn IS NOT NULL THEN 0.0 END) AS churn_rate
FROM merged GROUP BY PaymentMethod
