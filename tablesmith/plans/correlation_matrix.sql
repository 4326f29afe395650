-- Pearson correlation of each ordered pair of numeric-role columns, over rows where both are present.
WITH a AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS TotalCharges, CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS MonthlyCharges)
  FROM telco_accounts
)
SELECT 'tenure' AS col_a, 'tenure' AS col_b, CAST(CASE WHEN regr_count(tenure, tenure) >= 2 AND regr_sxx(tenure, tenure) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM a
UNION ALL
SELECT 'tenure' AS col_a, 'MonthlyCharges' AS col_b, CAST(CASE WHEN regr_count(tenure, MonthlyCharges) >= 2 AND regr_sxx(tenure, MonthlyCharges) > 0 AND regr_syy(tenure, MonthlyCharges) > 0 THEN regr_sxy(tenure, MonthlyCharges) / sqrt(regr_sxx(tenure, MonthlyCharges) * regr_syy(tenure, MonthlyCharges)) END AS DOUBLE) AS corr FROM a
UNION ALL
SELECT 'tenure' AS col_a, 'TotalCharges' AS col_b, CAST(CASE WHEN regr_count(tenure, TotalCharges) >= 2 AND regr_sxx(tenure, TotalCharges) > 0 AND regr_syy(tenure, TotalCharges) > 0 THEN regr_sxy(tenure, TotalCharges) / sqrt(regr_sxx(tenure, TotalCharges) * regr_syy(tenure, TotalCharges)) END AS DOUBLE) AS corr FROM a
UNION ALL
SELECT 'MonthlyCharges' AS col_a, 'tenure' AS col_b, CAST(CASE WHEN regr_count(MonthlyCharges, tenure) >= 2 AND regr_sxx(MonthlyCharges, tenure) > 0 AND regr_syy(MonthlyCharges, tenure) > 0 THEN regr_sxy(MonthlyCharges, tenure) / sqrt(regr_sxx(MonthlyCharges, tenure) * regr_syy(MonthlyCharges, tenure)) END AS DOUBLE) AS corr FROM a
UNION ALL
SELECT 'MonthlyCharges' AS col_a, 'MonthlyCharges' AS col_b, CAST(CASE WHEN regr_count(MonthlyCharges, MonthlyCharges) >= 2 AND regr_sxx(MonthlyCharges, MonthlyCharges) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM a
UNION ALL
SELECT 'MonthlyCharges' AS col_a, 'TotalCharges' AS col_b, CAST(CASE WHEN regr_count(MonthlyCharges, TotalCharges) >= 2 AND regr_sxx(MonthlyCharges, TotalCharges) > 0 AND regr_syy(MonthlyCharges, TotalCharges) > 0 THEN regr_sxy(MonthlyCharges, TotalCharges) / sqrt(regr_sxx(MonthlyCharges, TotalCharges) * regr_syy(MonthlyCharges, TotalCharges)) END AS DOUBLE) AS corr FROM a
UNION ALL
SELECT 'TotalCharges' AS col_a, 'tenure' AS col_b, CAST(CASE WHEN regr_count(TotalCharges, tenure) >= 2 AND regr_sxx(TotalCharges, tenure) > 0 AND regr_syy(TotalCharges, tenure) > 0 THEN regr_sxy(TotalCharges, tenure) / sqrt(regr_sxx(TotalCharges, tenure) * regr_syy(TotalCharges, tenure)) END AS DOUBLE) AS corr FROM a
UNION ALL
SELECT 'TotalCharges' AS col_a, 'MonthlyCharges' AS col_b, CAST(CASE WHEN regr_count(TotalCharges, MonthlyCharges) >= 2 AND regr_sxx(TotalCharges, MonthlyCharges) > 0 AND regr_syy(TotalCharges, MonthlyCharges) > 0 THEN regr_sxy(TotalCharges, MonthlyCharges) / sqrt(regr_sxx(TotalCharges, MonthlyCharges) * regr_syy(TotalCharges, MonthlyCharges)) END AS DOUBLE) AS corr FROM a
UNION ALL
SELECT 'TotalCharges' AS col_a, 'TotalCharges' AS col_b, CAST(CASE WHEN regr_count(TotalCharges, TotalCharges) >= 2 AND regr_sxx(TotalCharges, TotalCharges) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM a
