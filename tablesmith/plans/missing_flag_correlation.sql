-- Pearson correlation of the missing flags of five columns.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges)
  FROM telco_accounts
),
f AS (SELECT CAST(gender IS NULL AS DOUBLE) AS gender, CAST(tenure IS NULL AS DOUBLE) AS tenure, CAST((MonthlyCharges IS NULL OR isnan(MonthlyCharges)) AS DOUBLE) AS MonthlyCharges, CAST((TotalCharges IS NULL OR isnan(TotalCharges)) AS DOUBLE) AS TotalCharges, CAST(Churn IS NULL AS DOUBLE) AS Churn FROM a)
SELECT 'gender' AS col_a, 'gender' AS col_b, CAST(CASE WHEN regr_count(gender, gender) >= 2 AND regr_sxx(gender, gender) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'gender' AS col_a, 'tenure' AS col_b, CAST(CASE WHEN regr_count(gender, tenure) >= 2 AND regr_sxx(gender, tenure) > 0 AND regr_syy(gender, tenure) > 0 THEN regr_sxy(gender, tenure) / sqrt(regr_sxx(gender, tenure) * regr_syy(gender, tenure)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'gender' AS col_a, 'MonthlyCharges' AS col_b, CAST(CASE WHEN regr_count(gender, MonthlyCharges) >= 2 AND regr_sxx(gender, MonthlyCharges) > 0 AND regr_syy(gender, MonthlyCharges) > 0 THEN regr_sxy(gender, MonthlyCharges) / sqrt(regr_sxx(gender, MonthlyCharges) * regr_syy(gender, MonthlyCharges)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'gender' AS col_a, 'TotalCharges' AS col_b, CAST(CASE WHEN regr_count(gender, TotalCharges) >= 2 AND regr_sxx(gender, TotalCharges) > 0 AND regr_syy(gender, TotalCharges) > 0 THEN regr_sxy(gender, TotalCharges) / sqrt(regr_sxx(gender, TotalCharges) * regr_syy(gender, TotalCharges)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'gender' AS col_a, 'Churn' AS col_b, CAST(CASE WHEN regr_count(gender, Churn) >= 2 AND regr_sxx(gender, Churn) > 0 AND regr_syy(gender, Churn) > 0 THEN regr_sxy(gender, Churn) / sqrt(regr_sxx(gender, Churn) * regr_syy(gender, Churn)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'tenure' AS col_a, 'gender' AS col_b, CAST(CASE WHEN regr_count(tenure, gender) >= 2 AND regr_sxx(tenure, gender) > 0 AND regr_syy(tenure, gender) > 0 THEN regr_sxy(tenure, gender) / sqrt(regr_sxx(tenure, gender) * regr_syy(tenure, gender)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'tenure' AS col_a, 'tenure' AS col_b, CAST(CASE WHEN regr_count(tenure, tenure) >= 2 AND regr_sxx(tenure, tenure) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'tenure' AS col_a, 'MonthlyCharges' AS col_b, CAST(CASE WHEN regr_count(tenure, MonthlyCharges) >= 2 AND regr_sxx(tenure, MonthlyCharges) > 0 AND regr_syy(tenure, MonthlyCharges) > 0 THEN regr_sxy(tenure, MonthlyCharges) / sqrt(regr_sxx(tenure, MonthlyCharges) * regr_syy(tenure, MonthlyCharges)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'tenure' AS col_a, 'TotalCharges' AS col_b, CAST(CASE WHEN regr_count(tenure, TotalCharges) >= 2 AND regr_sxx(tenure, TotalCharges) > 0 AND regr_syy(tenure, TotalCharges) > 0 THEN regr_sxy(tenure, TotalCharges) / sqrt(regr_sxx(tenure, TotalCharges) * regr_syy(tenure, TotalCharges)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'tenure' AS col_a, 'Churn' AS col_b, CAST(CASE WHEN regr_count(tenure, Churn) >= 2 AND regr_sxx(tenure, Churn) > 0 AND regr_syy(tenure, Churn) > 0 THEN regr_sxy(tenure, Churn) / sqrt(regr_sxx(tenure, Churn) * regr_syy(tenure, Churn)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'MonthlyCharges' AS col_a, 'gender' AS col_b, CAST(CASE WHEN regr_count(MonthlyCharges, gender) >= 2 AND regr_sxx(MonthlyCharges, gender) > 0 AND regr_syy(MonthlyCharges, gender) > 0 THEN regr_sxy(MonthlyCharges, gender) / sqrt(regr_sxx(MonthlyCharges, gender) * regr_syy(MonthlyCharges, gender)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'MonthlyCharges' AS col_a, 'tenure' AS col_b, CAST(CASE WHEN regr_count(MonthlyCharges, tenure) >= 2 AND regr_sxx(MonthlyCharges, tenure) > 0 AND regr_syy(MonthlyCharges, tenure) > 0 THEN regr_sxy(MonthlyCharges, tenure) / sqrt(regr_sxx(MonthlyCharges, tenure) * regr_syy(MonthlyCharges, tenure)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'MonthlyCharges' AS col_a, 'MonthlyCharges' AS col_b, CAST(CASE WHEN regr_count(MonthlyCharges, MonthlyCharges) >= 2 AND regr_sxx(MonthlyCharges, MonthlyCharges) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'MonthlyCharges' AS col_a, 'TotalCharges' AS col_b, CAST(CASE WHEN regr_count(MonthlyCharges, TotalCharges) >= 2 AND regr_sxx(MonthlyCharges, TotalCharges) > 0 AND regr_syy(MonthlyCharges, TotalCharges) > 0 THEN regr_sxy(MonthlyCharges, TotalCharges) / sqrt(regr_sxx(MonthlyCharges, TotalCharges) * regr_syy(MonthlyCharges, TotalCharges)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'MonthlyCharges' AS col_a, 'Churn' AS col_b, CAST(CASE WHEN regr_count(MonthlyCharges, Churn) >= 2 AND regr_sxx(MonthlyCharges, Churn) > 0 AND regr_syy(MonthlyCharges, Churn) > 0 THEN regr_sxy(MonthlyCharges, Churn) / sqrt(regr_sxx(MonthlyCharges, Churn) * regr_syy(MonthlyCharges, Churn)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'TotalCharges' AS col_a, 'gender' AS col_b, CAST(CASE WHEN regr_count(TotalCharges, gender) >= 2 AND regr_sxx(TotalCharges, gender) > 0 AND regr_syy(TotalCharges, gender) > 0 THEN regr_sxy(TotalCharges, gender) / sqrt(regr_sxx(TotalCharges, gender) * regr_syy(TotalCharges, gender)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'TotalCharges' AS col_a, 'tenure' AS col_b, CAST(CASE WHEN regr_count(TotalCharges, tenure) >= 2 AND regr_sxx(TotalCharges, tenure) > 0 AND regr_syy(TotalCharges, tenure) > 0 THEN regr_sxy(TotalCharges, tenure) / sqrt(regr_sxx(TotalCharges, tenure) * regr_syy(TotalCharges, tenure)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'TotalCharges' AS col_a, 'MonthlyCharges' AS col_b, CAST(CASE WHEN regr_count(TotalCharges, MonthlyCharges) >= 2 AND regr_sxx(TotalCharges, MonthlyCharges) > 0 AND regr_syy(TotalCharges, MonthlyCharges) > 0 THEN regr_sxy(TotalCharges, MonthlyCharges) / sqrt(regr_sxx(TotalCharges, MonthlyCharges) * regr_syy(TotalCharges, MonthlyCharges)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'TotalCharges' AS col_a, 'TotalCharges' AS col_b, CAST(CASE WHEN regr_count(TotalCharges, TotalCharges) >= 2 AND regr_sxx(TotalCharges, TotalCharges) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'TotalCharges' AS col_a, 'Churn' AS col_b, CAST(CASE WHEN regr_count(TotalCharges, Churn) >= 2 AND regr_sxx(TotalCharges, Churn) > 0 AND regr_syy(TotalCharges, Churn) > 0 THEN regr_sxy(TotalCharges, Churn) / sqrt(regr_sxx(TotalCharges, Churn) * regr_syy(TotalCharges, Churn)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'Churn' AS col_a, 'gender' AS col_b, CAST(CASE WHEN regr_count(Churn, gender) >= 2 AND regr_sxx(Churn, gender) > 0 AND regr_syy(Churn, gender) > 0 THEN regr_sxy(Churn, gender) / sqrt(regr_sxx(Churn, gender) * regr_syy(Churn, gender)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'Churn' AS col_a, 'tenure' AS col_b, CAST(CASE WHEN regr_count(Churn, tenure) >= 2 AND regr_sxx(Churn, tenure) > 0 AND regr_syy(Churn, tenure) > 0 THEN regr_sxy(Churn, tenure) / sqrt(regr_sxx(Churn, tenure) * regr_syy(Churn, tenure)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'Churn' AS col_a, 'MonthlyCharges' AS col_b, CAST(CASE WHEN regr_count(Churn, MonthlyCharges) >= 2 AND regr_sxx(Churn, MonthlyCharges) > 0 AND regr_syy(Churn, MonthlyCharges) > 0 THEN regr_sxy(Churn, MonthlyCharges) / sqrt(regr_sxx(Churn, MonthlyCharges) * regr_syy(Churn, MonthlyCharges)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'Churn' AS col_a, 'TotalCharges' AS col_b, CAST(CASE WHEN regr_count(Churn, TotalCharges) >= 2 AND regr_sxx(Churn, TotalCharges) > 0 AND regr_syy(Churn, TotalCharges) > 0 THEN regr_sxy(Churn, TotalCharges) / sqrt(regr_sxx(Churn, TotalCharges) * regr_syy(Churn, TotalCharges)) END AS DOUBLE) AS corr FROM f
UNION ALL
SELECT 'Churn' AS col_a, 'Churn' AS col_b, CAST(CASE WHEN regr_count(Churn, Churn) >= 2 AND regr_sxx(Churn, Churn) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM f
