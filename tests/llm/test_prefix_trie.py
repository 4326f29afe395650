import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tablesmith.llm import prefix_trie


def expected(conversations):
    """Nodes by walking every conversation; ``conversations`` maps an id to its turns."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    rows, totals = [], {}
    for path in sorted(members, key=len, reverse=True):
        kids = children.get(path, [])
        leaves = sum(totals[k][0] for k in kids) or 1
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        totals[path] = leaves, own + sum(totals[k][1] for k in kids)
        ends = sorted(c for c in members[path] if len(conversations[c]) == len(path))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None
        rows.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(kids), *totals[path], digest))
    return sorted(rows, key=repr)


def built(trie):
    nodes = trie.nodes.join(prefix_trie.id_digests(trie.ends), "node", "left").drop("node")
    return sorted(map(tuple, nodes.collect()), key=repr)


# Invented turns.
@pytest.mark.parametrize("partitions", ["1", "8"])
def test_trie_equals_walking_every_conversation(spark, partitions, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_IN_CHUNK", 7)
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "tool", ""]), rng.choice(["yes", "no", "é", ""]))
    conversations = {i: [turn() for _ in range(rng.choice([1, 2, 3, 8]))] for i in range(150)}
    long = [turn() for _ in range(90)]
    conversations |= {500: long, 501: long[:45] + [("user", "other")] + long[:20], 502: long[:80]}
    conversations |= {i: [("system", "Hello.")] for i in range(600, 700)}
    rows = [(c, None if not i else i, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    conversations |= {-5: [], 1_000: []}
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", "x")], "conv_id long, turn long, role string, text string, node string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in (-5, 1_000, 1_000, 3, None)], "conv_id long")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert built(prefix_trie.build_trie(turns, ids)) == expected(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_one_conversation_over_many_tasks(spark):
    turns = spark.range(400).select(F.lit(4).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), (F.col("id") % 3).cast("string").alias("text"))
    nodes = prefix_trie.build_trie(turns.union(turns.withColumn("conv_id", F.lit(9)))).nodes
    assert nodes.count() == 401
    got = {r.depth: (r.conv_id, r.n_convs, r.n_leaves, r.saved_bytes) for r in nodes.collect()}
    assert got == {d: (4, 2, 1, 401 - max(d, 1)) for d in range(401)}


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.build_trie(turns).nodes.count() == 0
    assert [r.n_convs for r in prefix_trie.build_trie(turns, spark.range(3).select(F.col("id").alias("conv_id"))).nodes.collect()] == [3]
