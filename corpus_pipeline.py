"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base folder) and returns a table; ``run`` writes it as Parquet
and reads it back for the next.  All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm import exact_dedup, language_id, near_dedup, packing, queries, secret_scan
from tablesmith.session import new_path
from tablesmith.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents in no language (null texts and texts without letters) and fill missing labels.

    Where no document has a label there is nothing to learn from, and labels stay missing.
    """
    model = language_id.train(docs)
    found = F.nullif(language_id.language(F.col("text"), model)["lang"], F.lit(language_id.UNDETERMINED))
    found = docs.withColumns({"_found": found, "_letter": language_id.has_letter(F.col("text"))}).where("_letter")
    return found.withColumn("lang", F.coalesce("lang", "_found")).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one row of every text, that with the smallest id."""
    groups = exact_dedup.content_groups(docs)
    kept = groups.where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    rows = docs.withColumn("_digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_sha")), "left_semi")
    # A row that is there twice, id and text alike, passes the join twice.
    place = F.row_number().over(Window.partitionBy("doc_id", "_digest").orderBy("doc_id"))
    return rows.withColumn("_place", place).where("_place = 1").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of every group that shares four fifths of its five-word passages.

    Rows that share an id share the decision.
    """
    kept = near_dedup.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace every secret in the texts; the documents stay."""
    clean = docs.withColumn("_clean", secret_scan.redact(F.col("text")))
    changed = F.col("_clean") != F.col("text")
    length = F.when(changed, F.length("_clean").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumns({"text": F.coalesce("_clean", "text"), "n_chars": length}).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Training sequences of up to 2,048 tokens, one row per piece of a document."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents in folder ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = new_path(spark, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
