-- Cramer's V of every pair of categorical columns, from each pair's table of counts.
WITH long AS (
  UNPIVOT (SELECT row_number() OVER () AS id, CAST(gender AS VARCHAR) AS gender, CAST(SeniorCitizen AS VARCHAR) AS SeniorCitizen, CAST(Partner AS VARCHAR) AS Partner, CAST(Dependents AS VARCHAR) AS Dependents, CAST(PhoneService AS VARCHAR) AS PhoneService, CAST(MultipleLines AS VARCHAR) AS MultipleLines, CAST(InternetService AS VARCHAR) AS InternetService, CAST(OnlineSecurity AS VARCHAR) AS OnlineSecurity, CAST(TechSupport AS VARCHAR) AS TechSupport, CAST(StreamingTV AS VARCHAR) AS StreamingTV, CAST(Contract AS VARCHAR) AS Contract, CAST(PaperlessBilling AS VARCHAR) AS PaperlessBilling, CAST(PaymentMethod AS VARCHAR) AS PaymentMethod, CAST(Churn AS VARCHAR) AS Churn FROM telco_accounts)
  ON gender, SeniorCitizen, Partner, Dependents, PhoneService, MultipleLines, InternetService, OnlineSecurity, TechSupport, StreamingTV, Contract, PaperlessBilling, PaymentMethod, Churn INTO NAME col VALUE v
),
cells AS (SELECT a.col AS col_a, b.col AS col_b, a.v AS va, b.v AS vb, count(*) AS o FROM long a JOIN long b USING (id) GROUP BY ALL),
expected AS (
  SELECT *, sum(o) OVER (PARTITION BY col_a, col_b) AS n,
         sum(o) OVER (PARTITION BY col_a, col_b, va) * sum(o) OVER (PARTITION BY col_a, col_b, vb) / sum(o) OVER (PARTITION BY col_a, col_b) AS e
  FROM cells
),
sums AS (
  -- Empty cells add what is expected there: n in all, less that of the others.
  SELECT col_a, col_b, CAST(any_value(n) AS BIGINT) AS n, sum((o - e) * (o - e) / e) + any_value(n) - sum(e) AS x,
         least(count(DISTINCT va), count(DISTINCT vb)) AS m
  FROM expected GROUP BY col_a, col_b
)
SELECT col_a, col_b, n, CASE WHEN m > 1 THEN sqrt(greatest(x, 0) / (n * (m - 1))) END AS cramers_v FROM sums
