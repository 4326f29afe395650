"""The corpus operators over the tables of a folder, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import bytepair, class_lm, exact_dedup, language_id, near_dedup, neighbours, packing, secret_scan, transducer, url_filters, warc
from tablesmith.session import new_path
from tablesmith.sources.tables import read_table

# Which sites' pages to keep, by host and start of the path.
SITE_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
# Words in addresses of pages that no text corpus wants.
ADDRESS_PATTERNS = (
    "^casino^", "^poker^", "^betting^", "^porn^", "^xxx^", "^escort^", "^pills^", "^viagra^", "^spam^", "^payday^loan*^",
    "^login^", "^signin^", "^signup^", "^cart^", "^checkout^", "^wp-admin^", "^cgi-bin^",
)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    counts = transducer.count_tokens(read_table(spark, base, "documents"), tokenizer_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def document_encodings(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = bytepair.encode_documents(read_table(spark, base, "documents"), tokenizer_file())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = packing.pack_documents(read_table(spark, base, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context_length", "step_id")


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """The group of equal texts of every document; the largest id of each stays."""
    return exact_dedup.content_groups(read_table(spark, base, "documents"), keep="largest")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """What the archives of all pages hold about each page once written and read back."""
    path = new_path(spark, "warc")
    warc.write_archives(read_table(spark, base, "pages"), path)
    return warc.read_archives(spark, path).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts, places and a digest of the secrets of every document."""
    found = secret_scan.scan_secrets(read_table(spark, base, "documents"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    formal = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in formal],
        F.sha2(secret_scan.spans_text(of(*formal)), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return neighbours.nearest(read_table(spark, base, "embeddings"), lambda i: i % 50 == 0)


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents with nearly the same pairs of words; the smallest id of each stays."""
    return near_dedup.near_duplicates(read_table(spark, base, "documents"), words=2)


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document under a class model of six sevenths of them."""
    docs = read_table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model, counts = class_lm.train(docs.where(~held_out))
    scores = class_lm.score_texts(docs, model, counts)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Whether every page's address is allowed or blocked, by site rules and then by patterns."""
    rules = url_filters.rule_table(spark, [*SITE_RULES, *((pattern, "block") for pattern in ADDRESS_PATTERNS)])
    return url_filters.judge_urls(read_table(spark, base, "pages"), rules)
