import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.llm import components, exact_dedup, near_dedup

@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_exact_groups_equal_a_dictionary(spark, keep, best):
    rng = random.Random(1)
    texts = [rng.choice([None, "", "hot", "hot", "hot", "Hot", "hot ", "x" * 50_000, "x" * 50_000 + "y", f"own {i}"]) for i in range(600)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, keep_id long").repartition(5)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    want = [(i, best(g), len(g), i == best(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g]
    assert sorted(map(tuple, exact_dedup.content_groups(docs, keep=keep).collect())) == sorted(want)


def test_exact_groups_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, "B")], "doc_id long, text string")
    got = exact_dedup.content_groups(docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(tuple(r) for r in got if r.doc_id) == [(1, 1, 3, False), (1, 1, 3, True), (2, 2, 1, True)]
    assert {tuple(r) for r in got if r.doc_id is None} == {(None, 1, 3, False), (None, None, 1, True)}
    folded = exact_dedup.content_groups(docs, normalise=F.lower).collect()
    assert Counter(r.group_size for r in folded) == {3: 3, 2: 2}
    assert exact_dedup.content_groups(docs.limit(0)).count() == 0


def test_components_equal_union_find(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001 + i) for i in range(500)] + [(rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(600)]
    rng.shuffle(links)
    links = [(a, b) for a, b in links if a != b]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
    assert {r.node: r.component for r in got} == components.smallest_reachable(*zip(*links)) and len(got) == len({r.node for r in got})


def shingles(text, words):
    found = (text or "").lower().split()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def expected_groups(docs, words, percent=80):
    sets = {i: shingles(t, words) for i, t in docs}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = components.smallest_reachable(*zip(*links)) if links else {}
    return [(i, len(sets[i]), root.get(i, i), root.get(i, i) == i) for i in ids]


@pytest.mark.parametrize("words", [2, 5])
def test_near_groups_equal_all_pairs(spark, words):
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(400)]
    docs = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([60, 200, 900]))
        for _ in range(rng.choice([1, 2, 6, 20])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4, 9]) * len(base) // 200):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            docs.append(" ".join(copy))
    docs += [None, "", " \t\n", "One", "one", "one two", "ONE  two", "one two three", docs[0].upper()]
    rng.shuffle(docs)
    docs = list(enumerate(docs))
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, component string").repartition(4)
    assert sorted(map(tuple, near_dedup.near_duplicates(frame, words=words).collect())) == expected_groups(docs, words)


def test_near_groups_of_repeated_ids_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(4, text), (4, text), (7, text + " end"), (4, "other words here"), (None, "none")], "doc_id long, text string")
    rows = near_dedup.near_duplicates(docs).collect()
    assert [(r.component_id, r.kept) for r in rows if r.doc_id == 7] == [(4, False)]
    assert len(rows) == 5 and all(r.kept for r in rows if r.doc_id != 7)
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(3)
    one = rng.integers(0, 1 << 16, (500, near_dedup.SYMBOLS), dtype=np.uint16)
    other = one.copy()
    for row in other:
        row[rng.choice(near_dedup.SYMBOLS, 19, replace=False)] += 1
    assert (near_dedup.chunk_keys(one) == near_dedup.chunk_keys(other)).any(1).all()
