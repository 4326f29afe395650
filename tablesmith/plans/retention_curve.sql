-- Kaplan-Meier estimate per contract type over one row per customer.
WITH latest AS (
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService,
       OnlineSecurity, TechSupport, StreamingTV, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn
FROM telco_accounts
QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY tenure DESC NULLS LAST,
        Churn DESC NULLS LAST,
        gender DESC NULLS LAST,
        SeniorCitizen DESC NULLS LAST,
        Partner DESC NULLS LAST,
        Dependents DESC NULLS LAST,
        PhoneService DESC NULLS LAST,
        MultipleLines DESC NULLS LAST,
        InternetService DESC NULLS LAST,
        OnlineSecurity DESC NULLS LAST,
        TechSupport DESC NULLS LAST,
        StreamingTV DESC NULLS LAST,
        Contract DESC NULLS LAST,
        PaperlessBilling DESC NULLS LAST,
        PaymentMethod DESC NULLS LAST,
        MonthlyCharges DESC NULLS LAST,
        TotalCharges DESC NULLS LAST) = 1
),
counts AS (
  SELECT Contract, tenure, count(*) AS n, count(*) FILTER (WHERE Churn = 'Yes') AS n_left
  FROM latest WHERE Contract IS NOT NULL AND tenure >= 0 AND Churn IS NOT NULL GROUP BY ALL
),
risk AS (SELECT *, CAST(sum(n) OVER (PARTITION BY Contract ORDER BY tenure DESC) AS BIGINT) AS at_risk FROM counts)
SELECT Contract, tenure, at_risk, n_left, product(1 - n_left / at_risk) OVER (PARTITION BY Contract ORDER BY tenure) AS retention
FROM risk
