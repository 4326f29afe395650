import math
import random
from collections import Counter

import numpy as np

from tablesmith.llm import class_lm, language_id, neighbours


def test_neighbours_against_all_cosines(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 24))
    vectors = (centres[rng.integers(0, 30, 2000)] + 0.4 * rng.standard_normal((2000, 24))).astype(np.float32)
    vectors[100:120] = vectors[100]
    rows = [(i, v.tolist(), 0.0) for i, v in enumerate(vectors)]
    odd = [(5000, None, 0.0), (5050, [0.0] * 24, 0.0), (5100, [math.nan] * 24, 0.0), (5150, [math.inf] * 24, 0.0), (5200, [None] * 24, 0.0), (None, [1.0] * 24, 0.0), (0, vectors[0].tolist(), 0.0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score double").repartition(4)
    got = neighbours.nearest(table, lambda i: i % 50 == 0, block_rows=700).collect()
    exact = vectors.astype(np.float64)
    exact /= np.sqrt((exact**2).sum(1, keepdims=True))
    hits = 0
    for q in range(0, 2000, 50):
        cosines = exact @ exact[q]
        cosines[q] = -9
        found = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - cosines[r.vec_id]) < 1e-12 for r in found)
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
        hits += len({r.vec_id for r in found} & set(np.lexsort((np.arange(2000), -cosines))[:5].tolist()))
    assert len(got) == 200 and hits >= 0.95 * 200
    assert [r.vec_id for r in sorted((r for r in got if r.query_id == 100), key=lambda r: r["rank"])] == [101, 102, 103, 104, 105]


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0]), (50, [1.0, 2.0, 3.0])], "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, lambda i: i % 50 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == [(0, 1, 1), (0, 2, 2)]
    assert neighbours.nearest(table.limit(0), lambda i: i % 50 == 0).count() == 0


WORDS = {"en": "the river and house with water from this that have", "de": "der fluss und haus mit wasser von dieser das haben", "fr": "le fleuve et maison avec eau de cette que avoir"}


def sentences(n, seed):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(WORDS[lang].split(), k=rng.randint(4, 60))), lang) for i in range(n) for lang in [rng.choice([*WORDS])]]


def test_languages_of_texts_not_seen(spark):
    schema = "doc_id long, text string, lang string"
    model = language_id.train(spark.createDataFrame(sentences(300, 1) + [(1, None, "en"), (2, "x", None), (None, "x", "en")], schema))
    odd = [(900, None, "en"), (901, "", None), (902, "12 + 3 !", "de"), (None, "the river", "en"), (903, "water from the river " * 20_000, "en")]
    rows = language_id.identify_languages(spark.createDataFrame(sentences(200, 2) + odd, schema), model).collect()
    truth = {i: lang for i, _, lang in sentences(200, 2)}
    assert sum(r.lang == truth[r.doc_id] for r in rows if r.doc_id in truth) >= 198
    others = {r.doc_id: r.lang for r in rows if r.doc_id not in truth}
    assert others == {900: "und", 901: "und", 902: "und", None: "en", 903: "en"}
    assert all(0 <= r.score <= 1 for r in rows)


def test_nothing_learned_is_undetermined(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.train(none)
    assert [tuple(r) for r in language_id.identify_languages(spark.createDataFrame([(1, "the")], "doc_id long, text string"), model).collect()] == [(1, "und", 0.0)]
    assert language_id.identify_languages(none, model).count() == 0


def story(rng):
    """Sentences of article, noun and verb, so that the next word depends on the last."""
    return " ".join(f"{rng.choice(['the', 'a', 'one'])} {rng.choice(NOUNS)} {rng.choice(VERBS)}" for _ in range(rng.randint(1, 40)))


NOUNS, VERBS = [f"noun{i}" for i in range(40)], [f"verb{i}" for i in range(40)]


def test_base_scores_are_exact_and_classes_help(spark):
    rng = random.Random(4)
    docs = [(i, story(rng)) for i in range(400)] + [(400, None), (401, ""), (402, "The NOUN1 unknown1 unknown2"), (402, "verb1 x"), (None, "the")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    learned = [t for i, t in docs if i is not None and i % 2 == 0]
    count = Counter(w for t in learned for w in [*(t or "").lower().replace(" ", "_").split(), None])
    total, distinct = sum(count.values()), len(count)
    # With few counts sent to the tasks, most words take the way by join.
    results = []
    for sent in (1_000_000, 20):
        model, counts = class_lm.train(frame.where("doc_id % 2 = 0"), classes=8, clustered_words=min(sent, 90), sent_words=sent)
        assert (model.n_tokens, model.n_words) == (total, distinct)
        rows = class_lm.score_texts(frame, model, counts).collect()
        results.append({(r.doc_id, r.n_tokens): r for r in rows})
        assert len(rows) == len(docs)
        for i, t in docs:
            words = [*(t or "").lower().replace(" ", "_").split(), None]
            r = results[-1][i, len(words)]
            assert r.n_known == sum(w in count for w in words)
            assert abs(r.base_score - sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in words)) < 1e-6
            assert math.isfinite(r.score) and r.score < 0
    held_out = [r for (i, _), r in results[0].items() if i is not None and i % 2 and i < 400]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)


def test_probabilities_sum_to_one(spark):
    rng = random.Random(5)
    frame = spark.createDataFrame([(i, story(rng)) for i in range(60)], "doc_id long, text string")
    model, counts = class_lm.train(frame, classes=8, clustered_words=30)
    words = ["the", "a", "one", *NOUNS, *VERBS, "never-seen"]
    # A text ends at once or goes on with one of the words; a text of one word also holds its end.
    goes_on = sum(10 ** (model.score([w])[3][0] - end_after(model, w)) for w in words)
    assert abs(10 ** model.score([""])[3][0] + goes_on - 1) < 0.02


def end_after(model, word):
    """Log10 probability that a text ends behind ``word``."""
    at = model.find(class_lm.tokens([word])[0][:1])[0]
    number = model.numbers[at] if at >= 0 else class_lm.RARE
    return model.transition[model.word_class[number], model.word_class[class_lm.END]]


def test_words_beyond_the_clustered_ones_join_classes(spark):
    rng = random.Random(6)
    nouns, verbs = [f"rarenoun{i}" for i in range(60)], [f"rareverb{i}" for i in range(60)]
    common = [(i, story(rng)) for i in range(300)]
    rare = [(1000 + i, f"the {nouns[i % 60]} {rng.choice(VERBS)} a {rng.choice(NOUNS)} {verbs[i % 60]}") for i in range(240)]
    frame = spark.createDataFrame(common + rare, "doc_id long, text string").repartition(3)
    # Neither pair of words was seen together; only the classes tell the orders apart.
    new = spark.createDataFrame([(i, f"the {nouns[i]} {verbs[i - 7]}") for i in range(60)] + [(100 + i, f"the {verbs[i - 7]} {nouns[i]}") for i in range(60)], "doc_id long, text string")
    results = []
    for sent in (1_000_000, 50):
        model, counts = class_lm.train(frame, classes=8, clustered_words=83, sent_words=sent)
        assert counts.where(f"class = {class_lm.RARE}").count() == 0 and counts.count() == model.n_words
        results.append({r.doc_id: r.score for r in class_lm.score_texts(new, model, counts).collect()})
    assert all(abs(results[0][i] - results[1][i]) < 1e-9 for i in results[0])
    assert sum(results[0][i] > results[0][100 + i] + 0.5 for i in range(60)) >= 55


def test_equal_counts_still_found_classes(spark):
    frame = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(40))) for i in range(3)], "doc_id long, text string")
    model, counts = class_lm.train(frame, classes=8, clustered_words=20)
    assert counts.where("word != 0").select("class").distinct().count() > 1


def test_language_model_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model, counts = class_lm.train(none)
    assert class_lm.score_texts(none, model, counts).count() == 0
    row = class_lm.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model, counts).first()
    assert row.n_tokens == 3 and row.n_known == 0 and math.isfinite(row.score)
