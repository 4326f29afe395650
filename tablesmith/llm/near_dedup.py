"""Near duplicates by a multi-index Hamming join of MinHash signatures.

A text's word shingles give a signature of 50 symbols of 16 bits.  Two texts whose shingle
sets have a Jaccard similarity of 0.8 differ in about 10 symbols, and in more than 19 with a
probability of 0.0004.  The signature is split into 10 chunks of 5 symbols.  By the
pigeonhole principle two signatures that differ in at most 19 symbols have a chunk with at
most one difference, so they share one of the 50 keys that leave one symbol of one chunk out.
Every pair within that distance is therefore found.

Texts that share keys, directly or through others, form a candidate group.  Inside it all
pairs are compared on their full shingle sets, by matrix products over bounded blocks; large
groups are spread over as many tasks as they have pairs of blocks.  Only a spanning forest of
the confirmed links leaves a task.

Equal shingle sets are one node throughout.  Sets and shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.bytepair import blocks, strings
from tablesmith.llm.components import connected_components, smallest_reachable
from tablesmith.llm.shingles import MIX, shingle_sets, signatures
from tablesmith.session import cut_lineage

SYMBOLS, CHUNK = 50, 5
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 500_000
SLAB = 8_192


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """One key per chunk and symbol left out of it, for every signature."""
    keys = []
    for start in range(0, SYMBOLS, CHUNK):
        for out in range(start, start + CHUNK):
            key = np.full(len(signature), out + 1, np.uint64)
            for i in range(start, start + CHUNK):
                if i != out:
                    key = (key ^ signature[:, i]) * MIX
                    key ^= key >> np.uint64(31)
            keys.append(key)
    return np.array(keys).T.reshape(len(signature), SYMBOLS).view(np.int64)


def set_hashes(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every set."""
    mixed = np.append((shingles ^ shingles >> np.uint64(33)) * MIX, np.uint64(0))
    mixed ^= mixed >> np.uint64(29)
    total = np.append(np.uint64(0), np.cumsum(mixed * MIX))
    ends = np.cumsum(counts)
    return ((total[ends] - total[ends - counts]) ^ counts.astype(np.uint64)).view(np.int64)


def linked_pairs(shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets whose Jaccard similarity reaches ``percent``."""
    n, owner = len(counts), np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    number = np.cumsum(np.append(0, ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, np.int64)
    # Shingles of one set alone are in no intersection.
    size = np.bincount(number)
    shared = size[number] > 1
    number = np.cumsum(size > 1)[number[shared]] - 1
    owner = owner[order[shared]]
    common = np.zeros((n, n))
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, SLAB):
        a, b = np.searchsorted(number, (start, start + SLAB))
        part = np.zeros((n, min(SLAB, int(number[-1]) + 1 - start)), np.float32)
        part[owner[a:b], number[a:b] - start] = 1
        common += part @ part.T
    union = counts[:, None] + counts[None] - common
    return np.nonzero(np.triu(100 * common >= percent * union, 1))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of texts linked by nearly equal sets of word shingles.

    Two texts are linked when their sets of distinct ``words``-word shingles have a Jaccard
    similarity of ``percent`` (80 or more) per cent.  Returns one row per input row: the id,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept``
    (whether that is the row's own id).  A null text or one without words has no shingles,
    is linked with nothing and kept.  Rows that repeat an id are texts of their own; those
    that repeat the staying id stay with it.  Other columns of ``docs`` play no part.
    """

    def describe(texts: pa.Array) -> pa.Array:
        parts = [described_block(block) for block in blocks(strings(texts))]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n", pa.int64()), ("set", pa.int64()), ("keys", pa.list_(pa.uint64()))]))

    def described_block(texts: list[str]) -> pa.Array:
        shingles, counts = shingle_sets(texts, words)
        some = counts > 0
        keys = chunk_keys(signatures(shingles, counts[some], SYMBOLS))
        offsets = np.append(0, np.cumsum(some * SYMBOLS)).astype(np.int32)
        hashes = pa.array(set_hashes(shingles, counts), mask=~some)
        return pa.StructArray.from_arrays([pa.array(counts), hashes, pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))], names=["n", "set", "keys"])

    def sets(texts: pa.Array) -> pa.Array:
        shingles, counts = shingle_sets(strings(texts), words)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(shingles.view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(set_hashes(shingles, counts)), lists], names=["set", "shingles"])

    source = docs.select(F.col(id_column).alias("_id"), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    described = F.arrow_udf(describe, "n long, set long, keys array<long>").asNondeterministic()
    texts = cut_lineage(source.select("_id", described("_text").alias("_d")).select("_id", "_d.*"))

    # Texts that share a key are linked to the smallest of them: candidates, not pairs.
    keyed = texts.select("set", F.explode("keys").alias("key"))
    first = keyed.groupBy("key").agg(F.min("set").alias("first"), F.max("set").alias("last")).where("first < last").select("key", "first")
    groups = connected_components(keyed.join(first, "key").where("set != first").select("set", "first"))

    # One text for every set; an id that repeats may bring other texts, which go again.
    nodes = texts.join(groups.withColumnRenamed("node", "set"), "set").groupBy("set", "component").agg(F.min("_id").alias("_chosen"), F.max("n").alias("n"))
    nodes = cut_lineage(nodes)
    # Groups are split by number and by volume, so a group of long texts fits in memory too.
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    sizes = nodes.groupBy("component").agg(parts.alias("blocks"))
    chosen = nodes.join(sizes, "component").select("set", "component", "_chosen", "blocks", F.pmod(F.xxhash64("set"), "blocks").cast("int").alias("block"))
    full = source.join(chosen, F.col("_id").eqNullSafe(F.col("_chosen")))
    full = full.withColumn("_s", F.arrow_udf(sets, "set long, shingles array<long>").asNondeterministic()("_text")).where("_s.set = set")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    units = full.select("component", "set", "_s.shingles", "block", other.alias("_other")).select(
        "component", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"), "set", "shingles"
    )
    key = ["component", "low", "high"]
    links = units.repartition(*key).sortWithinPartitions(*key).mapInArrow(lambda batches: _confirm(batches, percent), "a long, b long")
    linked = connected_components(links).withColumnRenamed("node", "set")

    rows = texts.where("set is not null").join(linked, "set", "left").select("_id", "n", F.coalesce("component", "set").alias("component"))
    least = rows.groupBy("component").agg(F.min("_id").alias("component_id"))
    result = rows.join(least, "component").select("_id", "n", "component_id").union(texts.where("set is null").select("_id", "n", "_id"))
    return result.select(F.col("_id").alias(id_column), F.col("n").alias("n_shingles"), "component_id", F.col("_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """A spanning forest of the links inside each unit; a unit's rows follow each other."""

    def links(unit: pa.Table) -> pa.RecordBatch:
        nodes, first = np.unique(unit["set"].to_numpy(), return_index=True)
        lists = unit["shingles"].combine_chunks().take(pa.array(first))
        counts = lists.value_lengths().to_numpy()
        a, b = linked_pairs(lists.flatten().to_numpy(), counts, percent)
        found = smallest_reachable(a.tolist(), b.tolist())
        pairs = np.array([(x, y) for x, y in found.items() if x != y], np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(nodes[pairs[:, 0]]), pa.array(nodes[pairs[:, 1]])], names=["a", "b"])

    open_: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = np.array([table[c].to_numpy() for c in ("component", "low", "high")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), len(table)]
        for a, b in zip(cuts, cuts[1:]):
            part = table.slice(a, b - a)
            if open_ and any(open_[-1][c][0] != part[c][0] for c in ("component", "low", "high")):
                yield links(pa.concat_tables(open_))
                open_ = []
            open_.append(part)
    if open_:
        yield links(pa.concat_tables(open_))
