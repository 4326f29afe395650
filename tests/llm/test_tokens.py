import random
from collections import defaultdict

import numpy as np
import regex

from tablesmith.llm import bytepair, packing, pretokens, transducer

PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PARTS = ["a", "e", "l", "s", "r", "v", "t", "'", " ", "  ", "1", "\n", "\t", ".", "é", "　", "中", "<|endoftext|>", "😀", "the", "ing", "aaaa", "\0", "=", "E"]


def random_texts(n=4000, seed=5):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(n)] + ["", "x" * 3000]


def words_of(texts, starts):
    stream = pretokens.WordStream(texts, None, starts)
    data, found = stream.data.tobytes(), [[] for _ in texts]
    for a, n, p in zip(stream.start, stream.length, stream.piece):
        found[p].append(data[a : a + n].decode())
    return found


def test_both_splitters_equal_the_pattern():
    texts = random_texts()
    want = [PATTERN.findall(t) for t in texts]
    assert words_of(texts, pretokens.word_starts) == want
    assert words_of(texts, pretokens.word_starts_by_neighbours) == want


def test_prefix_scan_composes_in_order():
    maps = np.random.default_rng(1).integers(0, 11, (37, 11)).astype(np.uint8)
    scanned, state = pretokens.compose_scan(maps), np.arange(11)
    for i, m in enumerate(maps):
        state = m[state]
        assert (scanned[i] == state).all()


def test_distinct_spans_tell_every_content_apart():
    data = np.frombuffer(b"ab\0ab\0longer-than-eight longer-than-eight longer-than-nine!", np.uint8)
    start, length = np.array([0, 3, 0, 6, 24, 42]), np.array([2, 2, 3, 17, 17, 17])
    first, which = pretokens.distinct_spans(data, start, length)
    texts = [data[a : a + n].tobytes() for a, n in zip(start, length)]
    assert [texts[first[w]] for w in which] == texts and len(first) == len(set(texts))


def test_encoding_and_counts_equal_the_library(tokenizer_path, library):
    texts = random_texts()
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    pairs = bytepair.load(tokenizer_path)
    ids, counts = pairs.encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want
    assert pairs.decode(ids, counts) == texts
    assert transducer.Transducer(pairs).count_texts(texts).tolist() == [len(w) for w in want]


def test_a_machine_that_starts_afresh_counts_the_same(tokenizer_path, monkeypatch):
    texts = random_texts(800)
    pairs = bytepair.load(tokenizer_path)
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 50)
    monkeypatch.setattr(transducer, "BYTES_AT_ONCE", 400)
    assert (transducer.Transducer(pairs).count_texts(texts) == pairs.encode(texts)[1]).all()


def test_operators_keep_every_odd_row(odd_docs, tokenizer_path, library):
    key = lambda r: tuple((v is None, v) for v in r)
    docs = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    ids = [library.encode(t, add_special_tokens=False).ids for _, t in docs]
    got = transducer.count_tokens(odd_docs, tokenizer_path)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens"]
    assert sorted(map(tuple, got.collect()), key=key) == sorted([(d, len(t.encode()), len(i)) for (d, t), i in zip(docs, ids)], key=key)
    got = bytepair.encode_documents(odd_docs, tokenizer_path)
    assert sorted(((r.doc_id, r.ids, r.decoded) for r in got.collect()), key=key) == sorted([(d, i, t) for (d, t), i in zip(docs, ids)], key=key)
    empty = odd_docs.limit(0)
    assert transducer.count_tokens(empty, tokenizer_path).count() == bytepair.encode_documents(empty, tokenizer_path).count() == 0


def check_packing(rows, want):
    """Every id lies in one piece, sequences have no holes; returns their lengths."""
    sequences, docs = defaultdict(list), defaultdict(dict)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        docs[r.doc_id][r.start] = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(docs[r.doc_id][r.start]) == r.length
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= 2048
    assert {d: [i for _, part in sorted(p.items()) for i in part] for d, p in docs.items()} == want
    return [sum(n for _, n in p) for p in sequences.values()]


def test_packing_loses_no_token_and_fills_windows(spark, tokenizer_path, library):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["the", "of", "and", "river"], k=rng.choice([0, 1, 40, 300, 900, 5000]))) for _ in range(300)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    rows = packing.pack_documents(docs, tokenizer_path).collect()
    want = {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    lengths = check_packing(rows, want)
    assert sum(n not in packing.TIERS for n in lengths) <= 2
    steps = defaultdict(set)
    for r in rows:
        steps[r.step_id].add((r.context_length, r.sequence_id))
    for found in steps.values():
        assert len({c for c, _ in found}) == 1 and sum(c for c, _ in found) <= packing.STEP_TOKENS


def test_packing_odd_rows_and_an_empty_table(odd_docs, tokenizer_path):
    rows = packing.pack_documents(odd_docs, tokenizer_path).collect()
    counts = transducer.count_tokens(odd_docs, tokenizer_path).collect()
    assert sum(r.length for r in rows) == sum(r.n_tokens + 1 for r in counts)
    assert packing.pack_documents(odd_docs.limit(0), tokenizer_path).count() == 0
