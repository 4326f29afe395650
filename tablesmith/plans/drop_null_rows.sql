-- Numeric projection without rows that miss a value.
SELECT SeniorCitizen, tenure, MonthlyCharges FROM telco_accounts
WHERE SeniorCitizen IS NOT NULL AND tenure IS NOT NULL AND MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges)
