-- Row and column count of the labelled accounts.
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(18 AS INTEGER) AS n_columns FROM telco_accounts
