-- The row of highest tenure, then Churn, then of every other column in order, per customer.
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
