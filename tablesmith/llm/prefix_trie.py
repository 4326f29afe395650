"""The trie of conversation prefixes, with totals of every subtree by tree contraction.

Conversations that begin with the same turns share a path from the root.  A node is a
distinct sequence of first turns, known by a running hash of them, so no level has to wait
for the one above.

Totals over subtrees are found in rounds of joins.  Every round rakes the leaves, adding
their totals to their parents, and compresses chains: a node with a single child is taken
out when a hash says so for it and not for its parent, and its child moves up.  So a round
removes a fixed share of the nodes whatever the tree's shape, and long conversations take no
more than a number of rounds that grows with the logarithm of their length.  At the end the
nodes taken out of chains get their totals back from the nodes below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.session import cut_lineage, saved

ROOT = bytes(16)
# Odd multipliers of the two halves of the running hash.
BASES = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)
IDS_IN_CHUNK = 1_000


class Trie(NamedTuple):
    """``nodes`` (one row per node) and ``ends`` (``node`` and ``conv_id`` of every conversation)."""

    nodes: DataFrame
    ends: DataFrame


class _Prefix(NamedTuple):
    """The turns of a conversation so far: how many, and both halves of their hash."""

    conv: int | None = None
    turns: int = 0
    low: int = 0
    high: int = 0


def _hash_turns(convs: np.ndarray, digests: np.ndarray, before: _Prefix) -> tuple[np.ndarray, np.ndarray, np.ndarray, _Prefix]:
    """Depth, hash and hash of the turns before, for consecutive turns; and where they end.

    The hash of a sequence is a polynomial in an odd base whose coefficients are the turns'
    digests.  Conversations are contiguous; the first may go on from ``before``.
    """
    n = len(convs)
    new = np.append(True, convs[1:] != convs[:-1])
    start = np.flatnonzero(new)[np.cumsum(new) - 1]
    place = np.arange(n) - start
    goes_on = convs == before.conv if before.conv is not None else np.zeros(n, bool)
    hashes = np.empty((n, 2), np.uint64)
    for half, (base, so_far) in enumerate(zip(BASES, before[2:])):
        powers = np.cumprod(np.append(np.uint64(1), np.full(n - 1, base, np.uint64)), dtype=np.uint64)
        total = np.append(np.uint64(0), np.cumsum(digests[:, half] * powers[place], dtype=np.uint64))
        own = total[1:] - total[start]
        hashes[:, half] = np.where(goes_on, np.uint64(so_far) + np.uint64(pow(base, before.turns, 2**64)) * own, own)
    depth = place + 1 + goes_on * before.turns
    parents = np.vstack([np.array([before[2:]], np.uint64), hashes[:-1]])
    parents[new & ~goes_on] = 0
    return depth, hashes, parents, _Prefix(int(convs[-1]), int(depth[-1]), int(hashes[-1, 0]), int(hashes[-1, 1]))


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch.column(0).to_numpy(), np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u8").reshape(-1, 2)


def _last_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first conversation of a task, and the part of its last one that lies in the task."""
    first, last = None, _Prefix()
    for batch in batches:
        if batch.num_rows:
            convs, digests = _columns(batch)
            first = int(convs[0]) if first is None else first
            *_, last = _hash_turns(convs, digests, last)
    if first is not None:
        halves = np.array(last[2:], np.uint64).view(np.int64).tolist()
        row = dict(zip(("task", "first", "conv", "turns", "low", "high"), (TaskContext.get().partitionId(), first, last.conv, last.turns, *halves)))
        yield pa.RecordBatch.from_pylist([row])


def _prefixes_before_tasks(turns: DataFrame) -> dict[int, _Prefix]:
    """For every task, the part of the conversation that it begins with in the tasks before.

    One row per task comes to the driver.
    """
    before, so_far = {}, _Prefix()
    for r in sorted(turns.mapInArrow(_last_prefix, "task long, first long, conv long, turns long, low long, high long").collect()):
        before[r.task] = so_far
        own = [h % 2**64 for h in (r.low, r.high)]
        if r.first == r.conv == so_far.conv:  # the whole task lies within one conversation
            own = [(s + pow(b, so_far.turns, 2**64) * h) % 2**64 for s, b, h in zip(so_far[2:], BASES, own)]
            so_far = _Prefix(r.conv, so_far.turns + r.turns, *own)
        else:
            so_far = _Prefix(r.conv, r.turns, *own)
    return before


def _binary(halves: np.ndarray) -> pa.Array:
    offsets = np.arange(len(halves) + 1, dtype=np.int32) * 16
    return pa.Array.from_buffers(pa.binary(), len(halves), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(halves))])


def _path_nodes(before: dict[int, _Prefix]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns as nodes on their conversation's path."""

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = before.get(TaskContext.get().partitionId(), _Prefix())
        for batch in batches:
            if batch.num_rows:
                depth, hashes, parents, last = _hash_turns(*_columns(batch), last)
                yield pa.RecordBatch.from_arrays([batch.column(0), _binary(hashes), _binary(parents), pa.array(depth), batch.column(2)], names=["conv_id", "node", "parent", "depth", "bytes"])

    return nodes


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sum of each of ``values`` over its subtree, itself included.

    ``tree`` has ``node``, ``parent`` (null for the one root), ``kids`` (its number of
    children) and the values as long columns.
    """
    # What a node must still pass on when it is raked, for the nodes taken out above it.
    above = {f"above_{v}": F.lit(0).cast("long") for v in values}
    left = saved(tree.select("node", "parent", "kids", *values).withColumns(above))
    totals, taken_out, number = [], [], 0
    while True:
        is_leaf = F.col("kids") == 0
        totals.append(left.where(is_leaf).select("node", *values))
        leaves = left.where(is_leaf & F.col("parent").isNotNull())
        if leaves.isEmpty():
            break
        raked = leaves.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("_gone"), *[F.sum(F.col(v) + F.col(f"above_{v}")).alias(f"_{v}") for v in values])
        rest = left.where(~is_leaf).join(raked, "node", "left").withColumns(
            {"kids": F.col("kids") - F.coalesce("_gone", F.lit(0))} | {v: F.col(v) + F.coalesce(f"_{v}", F.lit(0)) for v in values}
        )
        number += 1
        chosen = lambda node: F.xxhash64(node, F.lit(number)) % 2 == 0
        is_out = (F.col("kids") == 1) & F.col("parent").isNotNull() & chosen("node") & ~chosen("parent")
        rest = rest.select("node", "parent", "kids", *values, *above, F.coalesce(is_out, F.lit(False)).alias("_out"))
        out = rest.where("_out").select(
            F.col("node").alias("parent"), F.col("parent").alias("_up"), *[F.col(v).alias(f"_{v}") for v in values], *[F.col(a).alias(f"_{a}") for a in above]
        )
        joined = rest.where("not _out").join(out, "parent", "left")
        is_moved = F.col("_up").isNotNull()
        moved = {f"above_{v}": F.when(is_moved, F.col(f"above_{v}") + F.col(f"_{v}") + F.col(f"_above_{v}")).otherwise(F.col(f"above_{v}")) for v in values}
        between = [(F.col(f"_{v}") + F.col(f"above_{v}")).alias(f"_between_{v}") for v in values]
        state = saved(
            joined.select("node", F.coalesce("_up", "parent").alias("parent"), "kids", *values, *[c.alias(a) for a, c in moved.items()], F.when(is_moved, F.col("parent")).alias("_over"), *between)
        )
        taken_out.append(state.where("_over is not null").select(F.col("_over").alias("node"), F.col("node").alias("below"), *[F.col(f"_between_{v}").alias(v) for v in values]))
        left = state.select("node", "parent", "kids", *values, *above)
    known = reduce(DataFrame.union, totals)
    if not taken_out:
        return known
    # A node taken out stands over one that left later, perhaps taken out itself: skip to the
    # first below that was a leaf, with twice the steps in every round.
    chain = saved(reduce(DataFrame.union, taken_out))
    while True:
        further = chain.select(F.col("node").alias("below"), F.col("below").alias("_next"), *[F.col(v).alias(f"_{v}") for v in values])
        chain = saved(
            chain.join(further, "below", "left").select(
                "node", F.coalesce("_next", "below").alias("below"), *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values], F.col("_next").isNotNull().alias("_moved")
            )
        )
        if chain.where("_moved").isEmpty():
            break
        chain = chain.drop("_moved")
    found = known.select(F.col("node").alias("below"), *[F.col(v).alias(f"_{v}") for v in values])
    return known.union(chain.join(found, "below").select("node", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values]))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation's turns follow ``turn``, null first; where that ties, a hash of the content
    decides.  Null roles and texts count as empty; rows without a ``conv_id`` play no part.
    ``conversations`` may name further conversations (``conv_id``) that have no turns.

    Per node: ``node``, ``conv_id`` (its smallest conversation), ``depth`` (0 for the root),
    ``parent_conv_id`` (that of its parent), ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes in its subtree) and ``saved_bytes``: the UTF-8 bytes that its subtree saves by storing
    shared turns once.  Without conversations there is no node.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"), "turn")
    order = ["conv_id", "turn", "digest"]
    rows = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "digest", "bytes"))
    paths = rows.mapInArrow(_path_nodes(_prefixes_before_tasks(rows)), "conv_id long, node binary, parent binary, depth long, bytes long")
    paths = saved(paths)

    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select("conv_id", "end.node")
    if conversations is not None:
        every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        ends = ends.join(every, "conv_id", "full").select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node"))
    ends = saved(ends.select("node", "conv_id"))

    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("bytes"), "conv_id", "n_convs")
    nodes = paths.groupBy("node", "parent", "depth", "bytes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).union(root)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"))
    nodes = saved(nodes.join(children, "node", "left").withColumn("kids", F.coalesce("kids", F.lit(0).cast("long"))))

    own = {"n_leaves": F.when(F.col("kids") == 0, 1).otherwise(0).cast("long"), "saved_bytes": (F.col("n_convs") - 1) * F.col("bytes")}
    totals = subtree_totals(nodes.withColumns(own), [*own])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(totals, "node").join(parents, "parent", "left")
    return Trie(nodes.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", F.col("kids").alias("n_children"), "n_leaves", "saved_bytes"), ends)


def _runs(nodes: list[bytes]) -> list[tuple[int, int]]:
    """Begin and end of every run of equal nodes."""
    cuts = [i for i in range(len(nodes)) if not i or nodes[i] != nodes[i - 1]]
    return list(zip(cuts, [*cuts[1:], len(nodes)]))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        starts = [i for a, b in _runs(nodes) for i in range(a, b, IDS_IN_CHUNK)]
        ends = [*starts[1:], len(nodes)]
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, ends)]
        first = batch.take(pa.array(starts, pa.int64()))
        yield pa.RecordBatch.from_arrays([first.column(0), first.column(1), pa.array(texts, pa.string())], names=["node", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done, nodes, texts = [], batch.column(0).to_pylist(), batch.column(2).to_pylist()
        for one, text in zip(nodes, texts):
            if one == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append({"node": node, "ids_sha256": digest.hexdigest()})
                node, digest = one, hashlib.sha256()
            digest.update(text.encode())
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if node is not None:
        yield pa.RecordBatch.from_pylist([{"node": node, "ids_sha256": digest.hexdigest()}])


def id_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ids_sha256``, the SHA-256 of its conversations' ids in rising order, with commas.

    Ids are first written out in chunks wherever they lie, so that the one task that must hash
    a long list reads it in few rows, and never holds it whole.
    """
    order = ["node", "conv_id"]
    chunks = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_chunks, "node binary, first long, ids string")
    return chunks.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node binary, ids_sha256 string")
