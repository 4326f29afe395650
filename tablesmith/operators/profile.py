"""Table profiling: shape, types, missing and distinct counts, descriptions, roles,
value counts, histograms and correlations.

Every report is a DataFrame with a fixed schema, one row per column (or per column and
value).  Reports over many columns are one aggregate over the table, or one unpivot into
``(column_name, value)`` rows followed by partial aggregation, so the number of scans does
not grow with the number of columns and a hot value is combined map-side before shuffling.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions.parse import is_missing, present_value, value_text
from tablesmith.operators.quantiles import column_quantiles, percentile_label

DESCRIBE_PERCENTILES = (0.0, 0.05, 0.5, 0.95, 0.99, 1.0)
SUMMARY_PERCENTILES = (0.05, 0.10, 0.20, 0.30, 0.40, 0.50, 0.60, 0.70, 0.80, 0.90, 0.95, 0.99)
OVERVIEW_PERCENTILES = (0.05, 0.50, 0.95, 0.99)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def _positions(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """A small table ``(position, column_name, dtype)`` from the schema."""
    cols = list(cols) if cols is not None else df.columns
    types = _types(df)
    rows = [(i + 1, c, types[c].simpleString()) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, dtype string")


def is_number_type(dtype: T.DataType) -> bool:
    """Integer, floating and decimal columns; booleans are not numbers."""
    return isinstance(dtype, T.NumericType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_number_type(f.dataType)]


def _unpivot(df: DataFrame, exprs: dict[str, Column], extra: Sequence[Column] = ()) -> DataFrame:
    """Rows ``(column_name, value, extra...)``, one per input row and entry of ``exprs``."""
    structs = [F.struct(F.lit(name).alias("column_name"), e.alias("value")) for name, e in exprs.items()]
    return df.select(*extra, F.inline(F.array(*structs)))


def column_types(df: DataFrame) -> DataFrame:
    """Each column with its 1-based position and Spark's simple type name."""
    return _positions(df)


def select_by_type(df: DataFrame) -> DataFrame:
    """Keep the integer, floating and decimal columns, in table order; not booleans."""
    return df.select(*[_q(c) for c in numeric_columns(df)])


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (every row counted) and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None, with_rows: bool = False) -> DataFrame:
    """Missing values per column, zeros included: null, and NaN in float columns.

    ``with_rows`` adds ``n_rows``, the table's row count, from the same aggregate.
    """
    cols = list(cols) if cols is not None else df.columns
    types = _types(df)
    aggs = [F.count_if(is_missing(_q(c), types[c])).alias(f"c{i}") for i, c in enumerate(cols)]
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    extra = [F.col("_rows").alias("n_rows")] if with_rows else []
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_missing"), *extra) for i, c in enumerate(cols)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct present values per column (text compared exactly)."""
    cols = list(cols) if cols is not None else df.columns
    types = _types(df)
    long = _unpivot(df, {c: value_text(_q(c), types[c]) for c in cols})
    counts = (
        long.where(F.col("value").isNotNull())
        .select("column_name", "value")
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    return (
        _positions(df, cols)
        .join(counts, "column_name", "left")
        .select("position", "column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))
    )


def approx_distinct_counts(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    rsd: float = 0.02,
    exact_below: int = 1000,
) -> DataFrame:
    """Estimated distinct present values per column, from HyperLogLog++ sketches.

    ``rsd`` is the sketch's relative standard deviation; 0.02 keeps estimates within 5%
    with high probability while each sketch stays a few kilobytes.

    Columns whose estimate is at most ``exact_below`` are recounted exactly, so small
    counts that decide column roles are never estimates.
    """
    cols = list(cols) if cols is not None else df.columns
    types = _types(df)
    est = df.agg(*[F.approx_count_distinct(value_text(_q(c), types[c]), rsd).alias(f"c{i}") for i, c in enumerate(cols)])
    row = est.first()
    small = [c for i, c in enumerate(cols) if row[f"c{i}"] <= exact_below]
    rows = [(c, float(row[f"c{i}"])) for i, c in enumerate(cols) if c not in small]
    out = df.sparkSession.createDataFrame(rows, "column_name string, n_distinct_est double")
    if small:
        exact = distinct_counts(df, small).select("column_name", F.col("n_distinct").cast("double").alias("n_distinct_est"))
        out = exact.unionByName(out)
    return out


def _moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows ``(column_name, count, mean, std, min, max)`` over present values, one aggregate."""
    types = _types(df)
    aggs = []
    structs = []
    for i, c in enumerate(cols):
        v = present_value(_q(c), types[c]).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"a{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("count"),
                F.col(f"a{i}").alias("mean"),
                F.col(f"s{i}").alias("std"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def describe_table(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    percentiles: Sequence[float] = DESCRIBE_PERCENTILES,
    labels: Sequence[str] | None = None,
    method: str = "exact",
) -> DataFrame:
    """Count, mean, sample std, min, max and quantiles of each numeric column.

    Statistics skip null and NaN; a column with no present value has count 0 and nulls.
    ``method="approx"`` takes the quantiles from a sketch with bounded rank error.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    labels = list(labels) if labels is not None else [percentile_label(p) for p in percentiles]
    moments = _moments(df, cols)
    quant = column_quantiles(df, cols, percentiles, labels, method=method)
    return (
        _positions(df, cols)
        .join(moments, "column_name")
        .join(quant, "column_name", "left")
        .orderBy("position")
        .select("column_name", "count", "mean", "std", "min", "max", *labels)
    )


def numeric_summary(
    df: DataFrame,
    cols: Sequence[str],
    percentiles: Sequence[float] = SUMMARY_PERCENTILES,
    method: str = "exact",
) -> DataFrame:
    """``describe_table`` with the twelve summary quantiles, labelled p05 … p99."""
    labels = [percentile_label(p, width=2) for p in percentiles]
    return describe_table(df, cols, percentiles, labels, method=method)


def table_overview(df: DataFrame, percentiles: Sequence[float] = OVERVIEW_PERCENTILES) -> DataFrame:
    """Per column: position, type, row count, missing count and, for numbers, spread.

    Row count, missing counts and moments come from one aggregate; the quantiles of the
    numeric columns from ``exact_quantiles``.
    """
    nums = numeric_columns(df)
    labels = [percentile_label(p) for p in percentiles]
    base = _positions(df).join(null_counts(df, with_rows=True), "column_name")
    if nums:
        stats = _moments(df, nums).drop("count").join(
            column_quantiles(df, nums, percentiles, labels), "column_name", "left"
        )
        base = base.join(stats, "column_name", "left")
    else:
        for c in ["mean", "std", "min", "max", *labels]:
            base = base.withColumn(c, F.lit(None).cast("double"))
    return (
        base.orderBy("position")
        .select(
            "position", "column_name", "dtype",
            F.col("n_rows").cast("bigint").alias("n_rows"),
            F.col("n_missing").cast("bigint").alias("n_missing"),
            "mean", "std", "min", *labels, "max",
        )
    )


@dataclass
class ColumnRoles:
    """Column names by role; every column is in exactly one of the first three lists,
    and ``numeric_categorical`` is also part of ``categorical``."""

    categorical: list[str] = field(default_factory=list)
    numeric: list[str] = field(default_factory=list)
    high_cardinality: list[str] = field(default_factory=list)
    numeric_categorical: list[str] = field(default_factory=list)


def _role(dtype: T.DataType, d: int, cat_th: int, car_th: int) -> str:
    if isinstance(dtype, T.StringType):
        return "categorical" if d <= car_th else "high_cardinality"
    return "numeric_categorical" if d < cat_th else "numeric"


def classify_columns(df: DataFrame, cols: Sequence[str] | None = None, cat_th: int = 10, car_th: int = 20) -> DataFrame:
    """Role of each column from its type and exact distinct count.

    Text: categorical when it has at most ``car_th`` values, else high_cardinality.
    Anything else, booleans included: numeric_categorical below ``cat_th`` values, else numeric.
    """
    counts = distinct_counts(df, cols)
    text = F.col("dtype") == "string"
    role = (
        F.when(text & (F.col("n_distinct") <= car_th), "categorical")
        .when(text, "high_cardinality")
        .when(F.col("n_distinct") < cat_th, "numeric_categorical")
        .otherwise("numeric")
    )
    return (
        _positions(df, cols)
        .join(counts.drop("position"), "column_name")
        .orderBy("position")
        .select("column_name", "dtype", "n_distinct", role.alias("role"))
    )


def column_roles(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    cat_th: int = 10,
    car_th: int = 20,
    exclude: Sequence[str] = (),
) -> ColumnRoles:
    """``classify_columns`` collected into name lists (a few values per column)."""
    cols = [c for c in (cols if cols is not None else df.columns) if c not in set(exclude)]
    roles = ColumnRoles()
    text_cats, num_cats = [], []
    for r in classify_columns(df, cols, cat_th, car_th).collect():
        if r.role == "categorical":
            text_cats.append(r.column_name)
        elif r.role == "numeric_categorical":
            num_cats.append(r.column_name)
        elif r.role == "numeric":
            roles.numeric.append(r.column_name)
        else:
            roles.high_cardinality.append(r.column_name)
    roles.categorical = text_cats + num_cats
    roles.numeric_categorical = num_cats
    return roles


def choose_encodings(df: DataFrame, cols: Sequence[str] | None = None, max_levels: int = 10) -> DataFrame:
    """label for a non-numeric column with exactly 2 values; one_hot for any column with 3
    to ``max_levels`` values; none otherwise."""
    counts = distinct_counts(df, cols)
    types = _types(df)
    non_numeric = [c for c in (cols if cols is not None else df.columns) if not is_number_type(types[c])]
    enc = (
        F.when(F.col("column_name").isin(non_numeric) & (F.col("n_distinct") == 2), "label")
        .when((F.col("n_distinct") >= 3) & (F.col("n_distinct") <= max_levels), "one_hot")
        .otherwise("none")
    )
    return counts.orderBy("position").select("column_name", "n_distinct", enc.alias("encoding"))


def _with_totals(grouped: DataFrame) -> DataFrame:
    """Adds ``_total``, the row count of each column over all its groups, null group included."""
    totals = grouped.groupBy("column_name").agg(F.sum("count").alias("_total"))
    return grouped.join(totals, "column_name")


def category_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count of each present value and ``100 * count / N`` (N counts every row)."""
    types = _types(df)
    grouped = (
        _unpivot(df, {c: value_text(_q(c), types[c]) for c in cols})
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return (
        _with_totals(grouped)
        .where(F.col("value").isNotNull())
        .select("column_name", "value", "count", (F.lit(100.0) * F.col("count") / F.col("_total")).alias("ratio"))
    )


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max, empty bins included.

    A constant column spans value ± 0.5; the maximum falls in the last bin.
    """
    long = _unpivot_present(df, cols)
    span = long.groupBy("column_name").agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    lo = F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn"))
    hi = F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx"))
    edges = span.select("column_name", lo.alias("_lo"), ((hi - lo) / bins).alias("_w"))
    binned = (
        long.join(F.broadcast(edges), "column_name")
        .select(
            "column_name",
            F.least(F.lit(bins), F.floor((F.col("value") - F.col("_lo")) / F.col("_w")).cast("int") + 1).alias("bin"),
        )
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = edges.select("column_name", "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    names = _positions(df, cols).select("column_name", "position")
    return (
        grid.join(binned, ["column_name", "bin"], "left")
        .join(names, "column_name")
        .orderBy("position", "bin")
        .select(
            "column_name",
            F.col("bin").cast("int").alias("bin"),
            (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        )
    )


def _unpivot_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    types = _types(df)
    return _unpivot(df, {c: present_value(_q(c), types[c]).cast("double") for c in cols}).where(
        F.col("value").isNotNull()
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair, diagonal included, over rows where both
    values are present.  Null with fewer than two such rows or a constant column."""
    types = _types(df)
    names = list(names) if names is not None else list(cols)
    vals = [present_value(_q(c), types[c]).cast("double") for c in cols]
    aggs = []
    n = len(cols)
    for i in range(n):
        for j in range(i, n):
            a, b = vals[i], vals[j]
            aggs += [
                F.regr_count(a, b).alias(f"n_{i}_{j}"),
                F.regr_sxy(a, b).alias(f"xy_{i}_{j}"),
                F.regr_sxx(a, b).alias(f"xx_{i}_{j}"),
                F.regr_syy(a, b).alias(f"yy_{i}_{j}"),
            ]
    structs = []
    for i in range(n):
        for j in range(n):
            a, b = (i, j) if i <= j else (j, i)
            cnt, xy, xx, yy = (F.col(f"{p}_{a}_{b}") for p in ("n", "xy", "xx", "yy"))
            valid = (cnt >= 2) & (xx > 0) & (yy > 0)
            corr = F.lit(1.0) if i == j else xy / F.sqrt(xx * yy)
            structs.append(
                F.struct(
                    F.lit(names[i]).alias("col_a"),
                    F.lit(names[j]).alias("col_b"),
                    F.when(valid, corr).alias("corr"),
                )
            )
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ascending order of ``order_by`` (nulls first), with rank 1..n.

    A top-k: each task keeps its own n smallest rows, then one merge of at most n rows a task.
    """
    ordered = [F.col(f"`{c}`").asc_nulls_first() for c in order_by]
    top = df.orderBy(*ordered).limit(n)
    w = Window.orderBy(*ordered)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *[_q(c) for c in df.columns])


def tail_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The last ``n`` rows in ascending order of ``order_by``, listed ascending with rank 1..n
    (rank n is the table's last row)."""
    reverse = [F.col(f"`{c}`").desc_nulls_last() for c in order_by]
    ordered = [F.col(f"`{c}`").asc_nulls_first() for c in order_by]
    top = df.orderBy(*reverse).limit(n)
    w = Window.orderBy(*ordered)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *[_q(c) for c in df.columns]).orderBy("rank")
