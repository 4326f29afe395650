"""DataFrame operators: profiling, target breakdowns, missing values, outliers, neighbours,
imputation, encoding, scaling, splitting and model helpers."""
