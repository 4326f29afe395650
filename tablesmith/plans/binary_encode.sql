-- Two-valued text and boolean columns replaced by 0/1 codes.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges)
  FROM telco_accounts
)
SELECT customerID, gender, SeniorCitizen, CAST(CASE WHEN Partner = (SELECT min(Partner) FROM telco_accounts) THEN 0 WHEN Partner = (SELECT max(Partner) FROM telco_accounts) THEN 1 END AS BIGINT) AS Partner, CAST(CASE WHEN Dependents = (SELECT min(Dependents) FROM telco_accounts) THEN 0 WHEN Dependents = (SELECT max(Dependents) FROM telco_accounts) THEN 1 END AS BIGINT) AS Dependents, tenure, CAST(CASE WHEN PhoneService = (SELECT min(PhoneService) FROM telco_accounts) THEN 0 WHEN PhoneService = (SELECT max(PhoneService) FROM telco_accounts) THEN 1 END AS BIGINT) AS PhoneService, MultipleLines, InternetService, OnlineSecurity, TechSupport, StreamingTV, Contract, CAST(CASE WHEN PaperlessBilling = (SELECT min(PaperlessBilling) FROM telco_accounts) THEN 0 WHEN PaperlessBilling = (SELECT max(PaperlessBilling) FROM telco_accounts) THEN 1 END AS BIGINT) AS PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, CAST(CASE WHEN Churn = (SELECT min(Churn) FROM telco_accounts) THEN 0 WHEN Churn = (SELECT max(Churn) FROM telco_accounts) THEN 1 END AS BIGINT) AS Churn
FROM a
