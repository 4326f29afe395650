"""One current row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str, newest: list[str]) -> DataFrame:
    """For each ``key`` its whole row that is highest in the columns ``newest``, then in the
    remaining columns in table order.

    Null is lowest, false is below true, NaN above all numbers, and text compares by code
    point.  The order is total, so copies of rows change nothing and a second run neither.
    Each task keeps one row per key before the shuffle, however often a key repeats.
    """
    others = [c for c in df.columns if c != key and c not in newest]
    best = df.groupBy(key).agg(F.max(F.struct(*newest, *others)).alias("_row"))
    return best.select(*[F.col(c) if c == key else F.col("_row")[c].alias(c) for c in df.columns])
