"""Profile report: the full exploratory profile of the labelled accounts, written as tables.

Each report is computed by its own operator and written as a parquet table under one
folder; the returned index lists the reports with their row counts and locations.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tablesmith.plans import accounts as acc
from tablesmith.session import new_path

REPORTS = {
    "table_overview": acc.table_overview,
    "classify_columns": acc.classify_columns,
    "category_summary": acc.category_summary,
    "numeric_summary": acc.numeric_summary,
    "histogram": acc.histogram,
    "target_mean_by_category": acc.target_mean_by_category,
    "numeric_mean_by_target": acc.numeric_mean_by_target,
    "boxplot_stats": acc.boxplot_stats,
    "outlier_thresholds": acc.outlier_thresholds,
    "has_outliers": acc.has_outliers,
    "missing_report": acc.missing_report,
    "missing_vs_target": acc.missing_vs_target,
    "correlation_matrix": acc.correlation_matrix,
    "rare_report": acc.rare_report,
}


def write_profile(spark: SparkSession, base: str, folder: str, parallel_jobs: int = 4) -> DataFrame:
    """Write every report under ``folder``; return ``(report, n_rows, path)``.

    The reports are independent jobs, submitted from a few threads at once so that small
    reports share the cluster instead of waiting for each other."""

    def write(item):
        name, build = item
        path = f"{folder}/{name}"
        build(spark, base).write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        index = list(pool.map(write, REPORTS.items()))
    return spark.createDataFrame(index, "report string, n_rows bigint, path string")


def profile_report(spark: SparkSession, base: str) -> DataFrame:
    return write_profile(spark, base, new_path(spark, "profile_report"))
