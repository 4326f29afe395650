-- Text values held by under 1% of rows become Rare; the customer code is left alone.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges)
  FROM telco_accounts
),
fr AS (
SELECT 'gender' AS column_name, gender AS value FROM telco_accounts WHERE gender IS NOT NULL GROUP BY gender HAVING count(*) >= 0.01 * (SELECT count(*) FROM telco_accounts)
UNION ALL
SELECT 'Partner' AS column_name, Partner AS value FROM telco_accounts WHERE Partner IS NOT NULL GROUP BY Partner HAVING count(*) >= 0.01 * (SELECT count(*) FROM telco_accounts)
UNION ALL
SELECT 'Dependents' AS column_name, Dependents AS value FROM telco_accounts WHERE Dependents IS NOT NULL GROUP BY Dependents HAVING count(*) >= 0.01 * (SELECT count(*) FROM telco_accounts)
UNION ALL
SELECT 'PhoneService' AS column_name, PhoneService AS value FROM telco_accounts WHERE PhoneService IS NOT NULL GROUP BY PhoneService HAVING count(*) >= 0.01 * (SELECT count(*) FROM telco_accounts)
UNION ALL
SELECT 'MultipleLines' AS column_name, MultipleLines AS value FROM telco_accounts WHERE MultipleLines IS NOT NULL GROUP BY MultipleLines HAVING count(*) >= 0.01 * (SELECT count(*) FROM telco_accounts)
UNION ALL
SELECT 'InternetService' AS column_name, InternetService AS value FROM telco_accounts WHERE InternetService IS NOT NULL GROUP BY InternetService HAVING count(*) >= 0.01 * (SELECT count(*) FROM telco_accounts)
UNION ALL
SELECT 'OnlineSecurity' AS column_name, OnlineSecurity AS value FROM telco_accounts WHERE OnlineSecurity IS NOT NULL GROUP BY OnlineSecurity HAVING count(*) >= 0.01 * (SELECT count(*) FROM telco_accounts)
UNION ALL
SELECT 'TechSupport' AS column_name, TechSupport AS value FROM telco_accounts WHERE TechSupport IS NOT NULL GROUP BY TechSupport HAVING count(*) >= 0.01 * (SELECT count(*) FROM telco_accounts)
UNION ALL
SELECT 'StreamingTV' AS column_name, StreamingTV AS value FROM telco_accounts WHERE StreamingTV IS NOT NULL GROUP BY StreamingTV HAVING count(*) >= 0.01 * (SELECT count(*) FROM telco_accounts)
UNION ALL
SELECT 'Contract' AS column_name, Contract AS value FROM telco_accounts WHERE Contract IS NOT NULL GROUP BY Contract HAVING count(*) >= 0.01 * (SELECT count(*) FROM telco_accounts)
UNION ALL
SELECT 'PaymentMethod' AS column_name, PaymentMethod AS value FROM telco_accounts WHERE PaymentMethod IS NOT NULL GROUP BY PaymentMethod HAVING count(*) >= 0.01 * (SELECT count(*) FROM telco_accounts)
UNION ALL
SELECT 'Churn' AS column_name, Churn AS value FROM telco_accounts WHERE Churn IS NOT NULL GROUP BY Churn HAVING count(*) >= 0.01 * (SELECT count(*) FROM telco_accounts)
)
SELECT customerID, CASE WHEN gender IS NULL THEN NULL WHEN gender IN (SELECT value FROM fr WHERE column_name = 'gender') THEN gender ELSE 'Rare' END AS gender, SeniorCitizen, CASE WHEN Partner IS NULL THEN NULL WHEN Partner IN (SELECT value FROM fr WHERE column_name = 'Partner') THEN Partner ELSE 'Rare' END AS Partner, CASE WHEN Dependents IS NULL THEN NULL WHEN Dependents IN (SELECT value FROM fr WHERE column_name = 'Dependents') THEN Dependents ELSE 'Rare' END AS Dependents, tenure, CASE WHEN PhoneService IS NULL THEN NULL WHEN PhoneService IN (SELECT value FROM fr WHERE column_name = 'PhoneService') THEN PhoneService ELSE 'Rare' END AS PhoneService, CASE WHEN MultipleLines IS NULL THEN NULL WHEN MultipleLines IN (SELECT value FROM fr WHERE column_name = 'MultipleLines') THEN MultipleLines ELSE 'Rare' END AS MultipleLines, CASE WHEN InternetService IS NULL THEN NULL WHEN InternetService IN (SELECT value FROM fr WHERE column_name = 'InternetService') THEN InternetService ELSE 'Rare' END AS InternetService, CASE WHEN OnlineSecurity IS NULL THEN NULL WHEN OnlineSecurity IN (SELECT value FROM fr WHERE column_name = 'OnlineSecurity') THEN OnlineSecurity ELSE 'Rare' END AS OnlineSecurity, CASE WHEN TechSupport IS NULL THEN NULL WHEN TechSupport IN (SELECT value FROM fr WHERE column_name = 'TechSupport') THEN TechSupport ELSE 'Rare' END AS TechSupport, CASE WHEN StreamingTV IS NULL THEN NULL WHEN StreamingTV IN (SELECT value FROM fr WHERE column_name = 'StreamingTV') THEN StreamingTV ELSE 'Rare' END AS StreamingTV, CASE WHEN Contract IS NULL THEN NULL WHEN Contract IN (SELECT value FROM fr WHERE column_name = 'Contract') THEN Contract ELSE 'Rare' END AS Contract, PaperlessBilling, CASE WHEN PaymentMethod IS NULL THEN NULL WHEN PaymentMethod IN (SELECT value FROM fr WHERE column_name = 'PaymentMethod') THEN PaymentMethod ELSE 'Rare' END AS PaymentMethod, MonthlyCharges, TotalCharges, CASE WHEN Churn IS NULL THEN NULL WHEN Churn IN (SELECT value FROM fr WHERE column_name = 'Churn') THEN Churn ELSE 'Rare' END AS Churn
FROM a
