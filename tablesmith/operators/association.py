"""How strongly categorical columns depend on each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.functions.parse import value_text
from tablesmith.operators.profile import _q, _types


def category_association(df: DataFrame, cols: list[str]) -> DataFrame:
    """``col_a``, ``col_b``, ``n`` and ``cramers_v`` for every ordered pair of columns.

    ``n`` counts the rows in which both are present.  Cramér's V lies between 0 (independent)
    and 1 (one tells the other); it is null where a column has one value or none.

    Rows are first counted by the combination of all the columns, of which there are few
    however long the table, and only combinations are then split into pairs.
    """
    types = _types(df)
    rows = df.select(*[value_text(_q(c), types[c]).alias(f"v{i}") for i, c in enumerate(cols)])
    combinations = rows.groupBy(*rows.columns).agg(F.count("*").alias("_n"))
    pairs = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"v{i}").alias("a"), F.col(f"v{j}").alias("b")) for i in range(len(cols)) for j in range(i, len(cols))]
    cells = combinations.select("_n", F.inline(F.array(*pairs))).groupBy("i", "j", "a", "b").agg(F.sum("_n").alias("o"))
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    cells = cells.withColumn("o", F.when(both, F.col("o")).otherwise(0))
    of = lambda *by: F.sum("o").over(Window.partitionBy("i", "j", *by))
    # A cell's part of chi-squared / n + 1.
    part = F.when(F.col("o") > 0, F.col("o") / F.col("of_a") * F.col("o") / F.col("of_b"))
    found = cells.withColumns({"of_a": of("a"), "of_b": of("b")}).groupBy("i", "j").agg(
        F.sum("o").alias("n"),
        F.sum(part).alias("parts"),
        F.least(F.count_distinct(F.when(F.col("o") > 0, F.col("a"))), F.count_distinct(F.when(F.col("o") > 0, F.col("b")))).alias("m"),
    )
    v = F.when(F.col("m") > 1, F.sqrt(F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col("parts") - 1) / (F.col("m") - 1)))))
    names = F.array(*map(F.lit, cols))
    ways = F.array_distinct(F.array(F.struct(F.col("i").alias("p"), F.col("j").alias("q")), F.struct(F.col("j").alias("p"), F.col("i").alias("q"))))
    return found.select(F.inline(ways), "n", v.alias("cramers_v")).select(names[F.col("p")].alias("col_a"), names[F.col("q")].alias("col_b"), "n", "cramers_v")
