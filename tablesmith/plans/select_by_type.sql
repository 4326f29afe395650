-- Integer and floating-point columns only.
SELECT SeniorCitizen, tenure, MonthlyCharges FROM telco_accounts
