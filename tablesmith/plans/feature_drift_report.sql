-- Per column of both account tables: shares of missing values and the distance of the distributions.
WITH both_tables AS (
  SELECT 'l' AS side, * EXCLUDE (Churn) REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges, CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS MonthlyCharges) FROM telco_accounts
  UNION ALL BY NAME
  SELECT 'o' AS side, * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges, CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS MonthlyCharges) FROM open_accounts
),
numbers AS (
  SELECT side, column_name, v FROM (SELECT side, CAST(tenure AS DOUBLE) AS tenure, CAST(MonthlyCharges AS DOUBLE) AS MonthlyCharges, CAST(TotalCharges AS DOUBLE) AS TotalCharges FROM both_tables)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (tenure, MonthlyCharges, TotalCharges))
),
texts AS (
  SELECT side, column_name, v FROM (SELECT side, CAST(gender AS VARCHAR) AS gender, CAST(SeniorCitizen AS VARCHAR) AS SeniorCitizen, CAST(Partner AS VARCHAR) AS Partner, CAST(Dependents AS VARCHAR) AS Dependents, CAST(PhoneService AS VARCHAR) AS PhoneService, CAST(MultipleLines AS VARCHAR) AS MultipleLines, CAST(InternetService AS VARCHAR) AS InternetService, CAST(OnlineSecurity AS VARCHAR) AS OnlineSecurity, CAST(TechSupport AS VARCHAR) AS TechSupport, CAST(StreamingTV AS VARCHAR) AS StreamingTV, CAST(Contract AS VARCHAR) AS Contract, CAST(PaperlessBilling AS VARCHAR) AS PaperlessBilling, CAST(PaymentMethod AS VARCHAR) AS PaymentMethod FROM both_tables)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (gender, SeniorCitizen, Partner, Dependents, PhoneService, MultipleLines, InternetService, OnlineSecurity, TechSupport, StreamingTV, Contract, PaperlessBilling, PaymentMethod))
),
number_shares AS (
  SELECT column_name, v, sum(l) OVER (PARTITION BY column_name ORDER BY v) / sum(l) OVER (PARTITION BY column_name) AS l,
         sum(o) OVER (PARTITION BY column_name ORDER BY v) / sum(o) OVER (PARTITION BY column_name) AS o
  FROM (SELECT column_name, v, count(*) FILTER (WHERE side = 'l') AS l, count(*) FILTER (WHERE side = 'o') AS o FROM numbers WHERE v IS NOT NULL GROUP BY ALL)
),
text_shares AS (
  SELECT column_name, v, l / sum(l) OVER (PARTITION BY column_name) AS l, o / sum(o) OVER (PARTITION BY column_name) AS o
  FROM (SELECT column_name, v, count(*) FILTER (WHERE side = 'l') AS l, count(*) FILTER (WHERE side = 'o') AS o FROM texts WHERE v IS NOT NULL GROUP BY ALL)
),
distances AS (
  SELECT column_name, max(abs(l - o)) AS distance FROM number_shares GROUP BY column_name
  UNION ALL
  SELECT column_name, sum(abs(l - o)) / 2 FROM text_shares GROUP BY column_name
),
missing AS (
  SELECT column_name, avg(CASE WHEN side = 'l' THEN CAST(v IS NULL AS INTEGER) END) AS labelled_missing, avg(CASE WHEN side = 'o' THEN CAST(v IS NULL AS INTEGER) END) AS open_missing
  FROM (SELECT side, column_name, CAST(v AS VARCHAR) AS v FROM numbers UNION ALL SELECT side, column_name, v FROM texts) GROUP BY column_name
)
SELECT column_name, labelled_missing, open_missing, distance FROM missing LEFT JOIN distances USING (column_name)
