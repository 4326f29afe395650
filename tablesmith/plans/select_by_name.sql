-- Columns whose name contains Service, with case.
SELECT PhoneService, InternetService FROM telco_accounts
