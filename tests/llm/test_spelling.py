import random
import re
from collections import Counter

import pytest

from tablesmith.llm import spelling

LETTERS = "abcdefghijklmnopqrstuvwxyzéüÿ×"


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b, by trying."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, min_length=5, min_count=3):
    lower = lambda w: re.sub("[A-Z]+", lambda m: m[0].lower(), w)
    n = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("slice_letters", [spelling.SLICE_LETTERS, 300])
def test_variants_equal_trying_all_pairs(spark, monkeypatch, slice_letters):
    monkeypatch.setattr(spelling, "SLICE_LETTERS", slice_letters)
    rng = random.Random(5)
    words = ["".join(rng.choices(LETTERS[:6], k=rng.choice([4, 5, 5, 6, 7]))) for _ in range(150)]
    for w in list(words):  # deliberately misspelt words, made up for the test
        for _ in range(3):
            i = rng.randrange(len(w))
            words.append(w[:i] + rng.choice(["", rng.choice(LETTERS), w[i] + rng.choice(LETTERS)]) + w[i + 1 :])
    long = "x" * 3_000
    texts = [" ".join(w.upper() if rng.random() < 0.2 else w for w in rng.choices(words, weights=range(1, len(words) + 1), k=400)) for _ in range(25)]
    texts += [None, "", " \n", "1-2", *[long] * 9, *[long + "y"] * 4, *[long[:-1] + "z"] * 3, "Ärger ärger ÄRGER ärger Ärgern " * 3, "hotword " * 5_000]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(4)
    rows = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(texts)


def test_no_texts(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("one two",)], "text string")).count() == 0


def test_every_kind_of_error_is_found_at_every_position():
    rng = random.Random(6)
    words = ["".join(rng.choices("ab", k=rng.randrange(1, 8))) for _ in range(120)]
    words = sorted(set(words))
    found = {(a, b) for q, w in spelling.PositionIndex(words).one_apart(words) for a, b in zip(q.tolist(), w.tolist())}
    assert found == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_apart(a, b)}
