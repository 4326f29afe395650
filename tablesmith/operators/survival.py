"""How long members of a group stay, when some have not left yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def retention_curve(df: DataFrame, group: str, time: str, left: Column) -> DataFrame:
    """The Kaplan-Meier estimate of the share still staying after each ``time``, per group.

    ``left`` tells whether a row's member left at its time or was still staying then.  Rows
    without group or time, or with a negative time, play no part.  Returns ``group``, ``time``,
    ``at_risk`` (members with at least this time), ``n_left`` and ``retention`` for each time
    that occurs.  Members are counted per time first, so the ordered part sees one row for each.
    """
    present = df.where(F.col(group).isNotNull() & (F.col(time) >= 0))
    counts = present.groupBy(group, time).agg(F.count("*").alias("_n"), F.count_if(left).alias("n_left"))
    in_order = Window.partitionBy(group).orderBy(time)
    at_risk = F.sum("_n").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    stay = counts.withColumn("at_risk", at_risk).withColumn("_stay", 1 - F.col("n_left") / F.col("at_risk"))
    return stay.select(group, time, "at_risk", "n_left", F.product("_stay").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("retention"))
