"""Missing-value reports: which columns have gaps, how they relate to the target, which
values go missing together."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.parse import is_missing
from tablesmith.operators.profile import _positions, _q, _types, _unpivot, correlation_matrix, null_counts


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round by scaling, rounding half to even and scaling back, as array libraries do."""
    scale = 10.0**places
    return F.bround(x * F.lit(scale), 0) / F.lit(scale)


def missing_report(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Columns with at least one missing value: ``n_miss`` and ``ratio`` (percent of all
    rows, two places, ties to even), largest first."""
    counts = null_counts(df, cols, with_rows=True)
    pos = _positions(df, cols).select("column_name", "position")
    return (
        counts.where(F.col("n_missing") > 0)
        .join(pos, "column_name")
        .orderBy(F.desc("n_missing"), "position")
        .select(
            "column_name",
            F.col("n_missing").cast("bigint").alias("n_miss"),
            round_half_even(F.lit(100.0) * F.col("n_missing") / F.col("n_rows")).alias("ratio"),
        )
    )


def columns_with_missing(df: DataFrame, cols: Sequence[str] | None = None) -> list[str]:
    """Names of the columns that have a missing value, in table order (one aggregate)."""
    cols = list(cols) if cols is not None else df.columns
    row = null_counts(df, cols).collect()
    have = {r.column_name for r in row if r.n_missing > 0}
    return [c for c in cols if c in have]


def missing_flags(df: DataFrame, cols: Sequence[str], suffix: str = "_NA_FLAG", keep: Sequence[str] | None = None) -> DataFrame:
    """Adds ``<col><suffix>``: 1 where the value is missing, else 0.

    ``keep`` lists the columns to keep beside the flags (all by default)."""
    types = _types(df)
    flags = [is_missing(_q(c), types[c]).cast("bigint").alias(f"{c}{suffix}") for c in cols]
    base = [_q(c) for c in (keep if keep is not None else df.columns)]
    return df.select(*base, *flags)


def missing_vs_target(df: DataFrame, y: Column, cols: Sequence[str]) -> DataFrame:
    """For each of ``cols`` that has a missing value, and each flag (1 missing, 0 present)
    that occurs: target mean and the number of rows with the target present.

    One pass: every column is split by its flag, and columns without a missing value are
    dropped afterwards by a join on the (small) grouped result."""
    types = _types(df)
    flags = {c: is_missing(_q(c), types[c]).cast("bigint") for c in cols}
    grouped = (
        _unpivot(df, flags, extra=[y.alias("_y")])
        .groupBy("column_name", F.col("value").alias("flag"))
        .agg(F.avg("_y").alias("target_mean"), F.count("_y").alias("count"))
    )
    with_missing = grouped.where(F.col("flag") == 1).select("column_name")
    return grouped.join(with_missing, "column_name", "left_semi")


def missing_pattern_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row count of every combination of missing flags that occurs."""
    types = _types(df)
    keys = [is_missing(_q(c), types[c]).alias(f"{c}_missing") for c in cols]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def missing_flag_correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of the 0/1 missing flags of every ordered pair of columns."""
    flagged = missing_flags(df, cols, suffix="__missing", keep=[])
    return correlation_matrix(flagged, [f"{c}__missing" for c in cols], names=list(cols))


__all__ = [
    "columns_with_missing",
    "missing_flag_correlation",
    "missing_flags",
    "missing_pattern_counts",
    "missing_report",
    "missing_vs_target",
    "round_half_even",
]
