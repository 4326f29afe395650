"""tablesmith: profile a table, clean it, engineer features and train a classifier, on Spark.

Every operator takes a DataFrame (and column names) and returns a DataFrame; anything that
learns from data is a ``pyspark.ml`` Estimator/Model pair, so it can be fitted on training
rows, saved, and applied to new rows.  ``tablesmith.plans`` holds the customer-attrition
recipes that read the account tables and chain the operators.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
