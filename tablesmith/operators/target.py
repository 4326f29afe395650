"""Breakdowns of a 0/1 target by categories, bands, numeric columns and missingness.

Each breakdown unpivots the grouping columns into ``(column_name, value)`` rows and runs one
partial aggregation, so hot values are combined in every task before the shuffle.  Null
values form their own group while counting rows, and are dropped from the output.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.parse import present_value, value_text
from tablesmith.operators.profile import _q, _types, _unpivot, _with_totals


def target_flag(col: Column | str, positive: str = "Yes", negative: str | None = "No") -> Column:
    """1 where ``col`` equals ``positive``; 0 where it equals ``negative`` (or, with
    ``negative=None``, any other present value); null otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    zero = c.isNotNull() if negative is None else (c == F.lit(negative))
    return F.when(c == F.lit(positive), F.lit(1)).when(zero, F.lit(0)).cast("bigint")


def _grouped(df: DataFrame, cols: Sequence[str], y: Column) -> DataFrame:
    types = _types(df)
    return (
        _unpivot(df, {c: value_text(_q(c), types[c]) for c in cols}, extra=[y.alias("_y")])
        .groupBy("column_name", "value")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.count("_y").alias("_ny"),
            F.avg("_y").alias("target_mean"),
        )
    )


def target_mean_by_category(df: DataFrame, cols: Sequence[str], y: Column) -> DataFrame:
    """Mean of the target ``y`` for each present value of each column."""
    return (
        _grouped(df, cols, y)
        .where(F.col("value").isNotNull())
        .select("column_name", "value", "target_mean")
    )


def target_rate_by_group(df: DataFrame, group_col: str, y: Column) -> DataFrame:
    """For each present value of ``group_col``: ``n`` rows with ``y`` present, and the mean
    of ``y`` over them (null when n is 0)."""
    return (
        df.where(_q(group_col).isNotNull())
        .groupBy(_q(group_col).alias(group_col))
        .agg(F.count(y).alias("n"), F.avg(y).alias("churn_rate"))
    )


def target_rate_by_columns(df: DataFrame, cols: Sequence[str], y: Column, name: str = "column_name") -> DataFrame:
    """``target_rate_by_group`` for several columns at once: ``(name, value, n, churn_rate)``."""
    return (
        _grouped(df, cols, y)
        .where(F.col("value").isNotNull())
        .select(F.col("column_name").alias(name), "value", F.col("_ny").alias("n"), F.col("target_mean").alias("churn_rate"))
    )


def rare_report(df: DataFrame, cols: Sequence[str], y: Column) -> DataFrame:
    """Per column its number of present values; per value its count, share of all rows and
    target mean."""
    grouped = _with_totals(_grouped(df, cols, y)).where(F.col("value").isNotNull())
    levels = grouped.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_levels"))
    return grouped.join(levels, "column_name").select(
        "column_name",
        F.col("n_levels").cast("bigint").alias("n_levels"),
        "value",
        "count",
        (F.col("count") / F.col("_total")).alias("ratio"),
        "target_mean",
    )


def numeric_mean_by_target(df: DataFrame, cols: Sequence[str], y: Column, target_name: str = "churn") -> DataFrame:
    """Mean of each numeric column (null and NaN skipped) for each present target class."""
    types = _types(df)
    aggs = [F.avg(present_value(_q(c), types[c]).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("mean")) for i, c in enumerate(cols)]
    return (
        df.select(y.alias(target_name), *[_q(c) for c in cols])
        .where(F.col(target_name).isNotNull())
        .groupBy(target_name)
        .agg(*aggs)
        .select(target_name, F.inline(F.array(*structs)))
    )
