-- First five rows in key order, ties by the other columns.
SELECT CAST(row_number() OVER (ORDER BY customerID ASC NULLS FIRST, gender ASC NULLS FIRST, SeniorCitizen ASC NULLS FIRST, Partner ASC NULLS FIRST, Dependents ASC NULLS FIRST, tenure ASC NULLS FIRST, PhoneService ASC NULLS FIRST, MultipleLines ASC NULLS FIRST, InternetService ASC NULLS FIRST, OnlineSecurity ASC NULLS FIRST, TechSupport ASC NULLS FIRST, StreamingTV ASC NULLS FIRST, Contract ASC NULLS FIRST, PaperlessBilling ASC NULLS FIRST, PaymentMethod ASC NULLS FIRST, MonthlyCharges ASC NULLS FIRST, TotalCharges ASC NULLS FIRST, Churn ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM telco_accounts
ORDER BY customerID ASC NULLS FIRST, gender ASC NULLS FIRST, SeniorCitizen ASC NULLS FIRST, Partner ASC NULLS FIRST, Dependents ASC NULLS FIRST, tenure ASC NULLS FIRST, PhoneService ASC NULLS FIRST, MultipleLines ASC NULLS FIRST, InternetService ASC NULLS FIRST, OnlineSecurity ASC NULLS FIRST, TechSupport ASC NULLS FIRST, StreamingTV ASC NULLS FIRST, Contract ASC NULLS FIRST, PaperlessBilling ASC NULLS FIRST, PaymentMethod ASC NULLS FIRST, MonthlyCharges ASC NULLS FIRST, TotalCharges ASC NULLS FIRST, Churn ASC NULLS FIRST
LIMIT 5
