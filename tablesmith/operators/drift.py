"""How far two tables' columns have moved apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.parse import present_value, value_text
from tablesmith.operators.profile import _q, _types, _unpivot
from tablesmith.operators.ranks import running_totals


def _value_counts(a: DataFrame, b: DataFrame, cols: list[str], numeric: bool) -> DataFrame:
    """``column_name``, ``value`` and the number of its rows in each table; null where missing."""
    sides = []
    for df, (here, there) in ((a, ("n_a", "n_b")), (b, ("n_b", "n_a"))):
        types = _types(df)
        # Adding zero makes -0.0 and 0.0 one value.
        value = lambda c: present_value(_q(c), types[c]).cast("double") + F.lit(0.0) if numeric else value_text(_q(c), types[c])
        counts = _unpivot(df, {c: value(c) for c in cols}).groupBy("column_name", "value").agg(F.count("*").alias(here))
        sides.append(counts.withColumn(there, F.lit(0).cast("long")))
    return sides[0].unionByName(sides[1]).groupBy("column_name", "value").agg(F.sum("n_a").alias("n_a"), F.sum("n_b").alias("n_b"))


def drift_report(a: DataFrame, b: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """``column_name``, ``a_missing`` and ``b_missing`` (shares of rows) and ``distance`` per column.

    The distance lies between 0 (equal shares of all values) and 1.  For numbers it is the
    largest difference between the two cumulative distributions, for other columns half the
    sum of the differences between the shares of each value.  It is null where a table has no
    present value.  Each table is read once per kind of column and counted by value first.
    """
    parts = []
    for cols, is_numeric in ((numeric, True), (categorical, False)):
        if not cols:
            continue
        counts = _value_counts(a, b, cols, is_numeric)
        missing = F.col("value").isNull()
        in_all = [F.sum(n).alias(f"{n}_all") for n in ("n_a", "n_b")]
        present = [F.coalesce(F.sum(F.when(~missing, F.col(n))), F.lit(0)).alias(f"{n}_present") for n in ("n_a", "n_b")]
        totals = counts.groupBy("column_name").agg(*in_all, *present)
        values = counts.where(~missing)
        if is_numeric:
            values = running_totals(values, "column_name", "value", ["n_a", "n_b"])
        # One row per column.
        shares = values.join(F.broadcast(totals), "column_name")
        # Over a common denominator the differences are whole numbers, and their sum is exact.
        whole = lambda n: F.col(n).cast("decimal(18,0)")
        apart = F.abs(whole("n_a") * whole("n_b_present") - whole("n_b") * whole("n_a_present"))
        largest = F.max(apart).cast("double") if is_numeric else F.sum(apart).cast("double") / 2
        both = F.first("n_a_present").cast("double") * F.first("n_b_present")
        distance = shares.groupBy("column_name").agg(F.when(both > 0, largest / both).alias("distance"))
        gone = lambda n: F.when(F.col(f"{n}_all") > 0, 1 - F.col(f"{n}_present") / F.col(f"{n}_all"))
        parts.append(totals.join(distance, "column_name", "left").select("column_name", gone("n_a").alias("a_missing"), gone("n_b").alias("b_missing"), "distance"))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
