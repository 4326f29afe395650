"""Exact duplicates by sorting content.

Rows are dealt into ranges of content by sampled splitters and sorted there, so equal texts
lie next to each other, and comparing neighbours in full finds the runs of equal texts.  The
splitters see the first bytes of a text, its hash and a salt taken from the row's id.  They
are short whatever the texts' length, and a text that makes up much of the table is spread
over many ranges.  Every run is reduced to one row with its best id and its size; only these
rows, at most one per salt and text, meet by their digest to join what the salt separated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.session import cut_lineage

HEAD_CHARS = 16
SALTS = 64


def content_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest", normalise=lambda text: text, salts: int = SALTS) -> DataFrame:
    """Each row's group of equal texts and whether the row stays.

    Texts are equal when ``normalise`` gives the same text; null counts as empty.  Of every
    group one row stays, the one with the smallest or largest id (``keep``).  Returns one row
    per input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.  Of rows that repeat the staying id and text, one is kept.  A null id
    stays only where its group has no other.  Other columns of ``docs`` play no part.
    """
    best: Column = F.col("_id").asc_nulls_last() if keep == "smallest" else F.col("_id").desc_nulls_last()
    extreme = F.min if keep == "smallest" else F.max
    text = F.coalesce(normalise(F.coalesce(F.col(text_column), F.lit(""))), F.lit(""))
    rows = docs.select(F.col(id_column).alias("_id"), text.alias("_text")).withColumns(
        {"_head": F.substring("_text", 1, HEAD_CHARS), "_hash": F.xxhash64("_text"), "_salt": F.pmod(F.xxhash64("_id", F.lit("salt")), F.lit(salts))}
    )
    # The ranges' keys are among the window's, so the sorted ranges serve it without another shuffle.
    order = ["_head", "_hash", "_salt"]
    run = Window.partitionBy(*order, "_text").orderBy(best)
    placed = rows.repartitionByRange(*order).select(
        "_id",
        "_salt",
        F.sha2("_text", 256).alias("_digest"),
        F.row_number().over(run).alias("_place"),
        F.count("*").over(run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_run"),
    )
    placed = cut_lineage(placed)
    same = Window.partitionBy("_digest")
    groups = placed.where(F.col("_place") == 1).select(
        "_digest", "_salt", extreme("_id").over(same).alias("_keep"), F.sum("_run").over(same).alias("_size")
    )
    return placed.join(groups, ["_digest", "_salt"]).select(
        F.col("_id").alias(id_column),
        F.col("_keep").alias("keep_id"),
        F.col("_size").alias("group_size"),
        (F.col("_id").eqNullSafe(F.col("_keep")) & (F.col("_place") == 1)).alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )
