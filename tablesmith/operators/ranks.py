"""Row numbers over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.session import cut_lineage


def number_rows(df: DataFrame, order: list[str | Column], name: str = "row_number") -> DataFrame:
    """``df`` with each row's number from 1 in the given order.

    The rows are dealt into ranges of the order and sorted there; a row's number is its place
    in its range plus the sizes of the ranges before.  Rows that tie are in one range, so an
    order with many ties needs a further column that tells them apart.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the task in its upper bits and the row's place in the task in the lower 33.
    placed = cut_lineage(placed.withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", 33)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(task.alias("_task")).count().select("_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    # One row per range: small whatever the table's size.
    numbered = placed.withColumn("_task", task).join(F.broadcast(offsets), "_task")
    return numbered.withColumn(name, F.col("_offset") + F.col("_at") - F.shiftleft("_task", 33) + 1).drop("_at", "_task", "_offset")


def number_within(df: DataFrame, keys: list[str], order: list[str | Column], name: str = "row_number") -> DataFrame:
    """``df`` with each row's number from 1 among the rows of equal, non-null ``keys``.

    A key with very many rows is spread over several ranges like any other part of the table.
    """
    numbered = number_rows(df, [*keys, *order], name)
    first = numbered.groupBy(*keys).agg(F.min(name).alias("_first"))
    return numbered.join(first, keys).withColumn(name, F.col(name) - F.col("_first") + 1).drop("_first")


def running_totals(df: DataFrame, key: str, order: str, values: list[str]) -> DataFrame:
    """``df`` with each of ``values`` replaced by its sum over all rows of the same ``key`` up to
    this one in rising ``order``.

    Totals are formed in ranges of key and order, and those of the ranges before are added.
    """
    placed = cut_lineage(df.repartitionByRange(key, order).withColumn("_task", F.spark_partition_id()))
    here = Window.partitionBy("_task", key).orderBy(order)
    before = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # A row per key and range that holds it: few, and small whatever the table's size.
    sums = placed.groupBy(key, "_task").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    offsets = sums.select(key, "_task", *[F.coalesce(F.sum(f"_{v}").over(before), F.lit(0)).alias(f"_{v}") for v in values])
    local = placed.withColumns({v: F.sum(v).over(here) for v in values})
    total = {v: F.col(v) + F.col(f"_{v}") for v in values}
    return local.join(offsets, [key, "_task"]).withColumns(total).drop("_task", *[f"_{v}" for v in values])
