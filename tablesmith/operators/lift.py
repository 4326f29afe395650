"""How well a score ranks the rows that turn out positive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.operators.ranks import number_rows


def lift_table(scored: DataFrame, score: str, label: str, groups: int = 10) -> DataFrame:
    """Rows ranked by ``score``, highest first, in ``groups`` of sizes that differ by at most one.

    Returns per group, from 1: ``n``, ``n_left`` (rows whose ``label`` is 1), ``churn_rate``,
    ``lift`` (that rate over the rate of all rows) and ``captured`` (share of all positive rows
    in this and earlier groups).  The last two are null without positive rows.  Empty groups
    have no row.  Rows of equal score come in an order of their own, spread by a hash of the row.
    """
    rows = scored.select(F.col(score).alias("_score"), F.col(label).alias("_label"), F.monotonically_increasing_id().alias("_row"))
    ranked = number_rows(rows, [F.col("_score").desc(), F.xxhash64("_row")], "_rank")
    # Ranks counted by group need the number of rows: one row, joined to all.
    size = ranked.agg(F.count("*").alias("_all"))
    at, small, larger = F.col("_rank") - 1, F.expr(f"_all div {groups}"), F.col("_all") % groups
    in_larger = larger * (small + 1)
    group = F.when(at < in_larger, F.floor(at / (small + 1))).otherwise(larger + F.floor((at - in_larger) / F.greatest(small, F.lit(1))))
    counts = ranked.join(F.broadcast(size)).groupBy((group + 1).cast("int").alias("decile")).agg(F.count("*").alias("n"), F.count_if(F.col("_label") == 1).alias("n_left"))
    # From here on there is one row per group.
    every, so_far = Window.partitionBy(), Window.orderBy("decile")
    positive = F.sum("n_left").over(every)
    rate = F.col("n_left") / F.col("n")
    return counts.select(
        "decile",
        "n",
        "n_left",
        rate.alias("churn_rate"),
        F.when(positive > 0, rate / (positive / F.sum("n").over(every))).alias("lift"),
        F.when(positive > 0, F.sum("n_left").over(so_far) / positive).alias("captured"),
    )
