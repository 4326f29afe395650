"""Exact and approximate quantiles that scale past one task's memory.

Spark's exact ``percentile`` keeps every distinct value of a group in one hash map and
merges it in a single task.  ``exact_quantiles`` instead brackets each wanted rank with a
mergeable sketch (``percentile_approx``), counts the values below each bracket in one
partial aggregation, and sorts only the values inside the brackets, a few per ten thousand
of the group, collapsed to distinct values.  A hot value repeated across a third of the
table is one row after the first aggregation.

Quantiles interpolate linearly at position ``(n - 1) q`` of the sorted present values.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.functions.parse import present_value

SKETCH_ACCURACY = 10_000
APPROX_ACCURACY = 10_000


def long_values(df: DataFrame, cols: Sequence[str], key: str = "column_name", value: str = "value") -> DataFrame:
    """Present values of ``cols`` as rows ``(key, value double)``; null and NaN dropped."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    structs = [
        F.struct(F.lit(c).alias(key), present_value(F.col(f"`{c}`"), fields[c]).cast("double").alias(value))
        for c in cols
    ]
    return df.select(F.inline(F.array(*structs))).where(F.col(value).isNotNull())


def exact_quantiles(
    long_df: DataFrame,
    probs: Sequence[float],
    keys: Sequence[str] = ("column_name",),
    value: str = "value",
    accuracy: int = SKETCH_ACCURACY,
    few_keys: bool = True,
) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group of ``keys``.

    Returns rows ``(keys..., qi, prob, quantile)``, ``qi`` indexing ``probs``.  Groups with
    no values give no rows.  ``few_keys`` says the number of groups is bounded (for
    instance one group per column), so the per-group bounds may be broadcast.
    """
    keys = list(keys)
    order = sorted(range(len(probs)), key=lambda i: probs[i])
    ps = [float(probs[i]) for i in order]
    m = len(ps)
    eps = 3.0 / accuracy
    lo_p = [max(0.0, p - eps) for p in ps]
    hi_p = [min(1.0, p + eps) for p in ps]

    base = long_df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    sketch = base.groupBy(*keys).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", lo_p + hi_p, accuracy).alias("_a"),
    )
    # The sketch ranks within n / accuracy of the target, which brackets both ranks that
    # interpolation needs once n >= 4 * accuracy; smaller groups are ranked whole.
    whole = F.col("_n") < F.lit(4 * accuracy)
    lo = F.array(
        *[F.lit(float("-inf")) if lo_p[i] <= 0.0 else F.when(whole, float("-inf")).otherwise(F.col("_a")[i]) for i in range(m)]
    )
    hi = F.array(
        *[F.lit(float("inf")) if hi_p[i] >= 1.0 else F.when(whole, float("inf")).otherwise(F.col("_a")[m + i]) for i in range(m)]
    )
    bounds = sketch.select(*keys, "_n", lo.alias("_lo"), hi.alias("_hi"))
    if few_keys:
        bounds = F.broadcast(bounds)
    joined = base.join(bounds, keys)

    # Values below bracket i: with lo sorted, v < lo[i] exactly when i >= j(v), where j(v)
    # counts the lower bounds not above v.  A histogram of j is at most m + 1 rows a group.
    j = F.size(F.filter("_lo", lambda x: x <= F.col("_v")))
    hist = joined.groupBy(*keys, j.alias("_j")).agg(F.count(F.lit(1)).alias("_c"))
    below = (
        hist.where(F.col("_j") < m)
        .select(*keys, F.explode(F.sequence(F.col("_j"), F.lit(m - 1))).alias("qi"), "_c")
        .groupBy(*keys, "qi")
        .agg(F.sum("_c").alias("_below"))
    )

    inside = F.filter(
        F.sequence(F.lit(0), F.lit(m - 1)),
        lambda i: (F.element_at("_lo", i + 1) <= F.col("_v")) & (F.col("_v") <= F.element_at("_hi", i + 1)),
    )
    bracket = (
        joined.select(*keys, "_n", "_v", F.explode(inside).alias("qi"))
        .groupBy(*keys, "qi", "_v")
        .agg(F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n"))
    )
    prob = F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("qi") + 1)
    w = Window.partitionBy(*keys, "qi").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        bracket.join(below, keys + ["qi"], "left")
        .withColumn("_below", F.coalesce("_below", F.lit(0)))
        .withColumn("_cum", F.sum("_c").over(w) + F.col("_below"))
        .withColumn("_pos", (F.col("_n") - 1) * prob)
        .withColumn("_r0", F.floor("_pos"))
        .withColumn("_r1", F.ceil("_pos"))
    )
    def covers(rank: str) -> Column:
        return (F.col("_cum") - F.col("_c") <= F.col(rank)) & (F.col(rank) < F.col("_cum"))

    picked = ranked.groupBy(*keys, "qi").agg(
        F.first("_pos").alias("_pos"),
        F.first("_r0").alias("_r0"),
        F.max(F.when(covers("_r0"), F.col("_v"))).alias("_v0"),
        F.max(F.when(covers("_r1"), F.col("_v"))).alias("_v1"),
    )
    frac = F.col("_pos") - F.col("_r0")
    quantile = F.when(frac == 0, F.col("_v0")).otherwise(F.col("_v0") + frac * (F.col("_v1") - F.col("_v0")))
    orig = F.element_at(F.array(*[F.lit(i) for i in order]), F.col("qi") + 1)
    return picked.select(*keys, orig.alias("qi"), prob.alias("prob"), quantile.alias("quantile"))


def approx_quantiles(
    long_df: DataFrame,
    probs: Sequence[float],
    keys: Sequence[str] = ("column_name",),
    value: str = "value",
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Quantiles from a mergeable sketch: each is a present value whose rank lies within
    ``n / accuracy`` of ``q n``.  Same output rows as ``exact_quantiles``."""
    keys = list(keys)
    agg = long_df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(F.col(value).cast("double"), [float(p) for p in probs], accuracy).alias("_a")
    )
    return agg.select(
        *keys, F.posexplode("_a").alias("qi", "quantile")
    ).withColumn("prob", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("qi") + 1)).select(
        *keys, "qi", "prob", "quantile"
    )


def column_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    labels: Sequence[str],
    method: str = "exact",
    accuracy: int | None = None,
) -> DataFrame:
    """One row per column: ``(column_name, <label_i>...)`` with the wanted quantiles."""
    long_df = long_values(df, cols)
    if method == "exact":
        q = exact_quantiles(long_df, probs, accuracy=accuracy or SKETCH_ACCURACY)
    elif method == "approx":
        q = approx_quantiles(long_df, probs, accuracy=accuracy or APPROX_ACCURACY)
    else:
        raise ValueError(f"unknown quantile method {method!r}")
    return q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("qi") == i, F.col("quantile"))).alias(lab) for i, lab in enumerate(labels)]
    )


def percentile_label(p: float, width: int = 0) -> str:
    """Column label of a quantile: p5, p50, p100, or zero-padded p05 with ``width=2``."""
    pct = round(p * 100, 6)
    text = str(int(pct)) if pct == int(pct) else str(pct).replace(".", "_")
    return "p" + text.zfill(width)
