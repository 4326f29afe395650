"""Scoring texts with a class-based bigram language model.

Words fall into classes, and a word's probability is that of its class after the class
before it, times its own share of the class.  The classes come from exchange clustering: the
most frequent words start in arbitrary classes and move, half of them at a time, to the class
that fits their neighbours best.  Then every other word of the training texts joins the class
that fits its own neighbours best.  Absolute discounting in every class sets probability aside
for words that training never saw, which count as one word, like the end of a text does.

Counts cover every training text.  What is sent to all tasks is bounded by parameters: the
words that found the classes, and the counts and classes of the most frequent words.  Those of
rarer words are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.bytepair import blocks, strings
from tablesmith.llm.pretokens import span_hashes
from tablesmith.llm.shingles import word_spans
from tablesmith.session import cut_lineage

CLASSES = 64
CLUSTERED_WORDS = 8_192
SENT_WORDS = 1_000_000
ROUNDS = 8
DISCOUNT = 0.75
SMOOTHING = 20.0
# Hash that stands for the end of a text.
END_WORD = 0
# Numbers, and classes, of the end and of words without a class: all but the most frequent
# ones while these are clustered, and in the finished model those that training never saw.
END, RARE = 0, 1
# In place of the class of a word that has to be looked up by a join.
OPEN = -1


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each followed by the end, and the number of tokens per text."""
    data, start, length, n = word_spans(texts)
    hashes = span_hashes(data, start, length).view(np.int64)
    stream = np.full(len(hashes) + len(texts), END_WORD, np.int64)
    word = np.ones(len(stream), bool)
    word[np.cumsum(n + 1) - 1] = False
    stream[word] = hashes
    return stream, n + 1


def neighbours(stream: np.ndarray, n: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word and class before every token; before the first of a text stands an end."""
    first = np.cumsum(n) - n
    word, before = np.append(END_WORD, stream[:-1]), np.append(END, classes[:-1])
    word[first], before[first] = END_WORD, END
    return word, before


def open_pairs(stream: np.ndarray, n: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which tokens form a pair with the one before in which a class is ``OPEN``, and for these
    the columns ``a``, ``b`` (words to look up), ``before`` and ``after`` (classes).

    A word whose class is known gives way to the other one, so that common words don't gather
    the pairs in one task of the join.
    """
    word, before = neighbours(stream, n, classes)
    out = (before == OPEN) | (classes == OPEN)
    word, stream, before, after = word[out], stream[out], before[out], classes[out]
    return out, [np.where(before == OPEN, word, stream), np.where(after == OPEN, stream, word), before, after]


def look_up(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """``pairs`` with the classes found for open ones, as ``_before`` and ``_after``, and the
    count ``_n`` of ``b``; words that training never saw are of class RARE."""
    for word, side, more in (("a", "before", []), ("b", "after", [F.col("n").alias("_n")])):
        known = counts.select(F.col("word").alias(word), F.col("class").alias("_class"), *more)
        found = F.when(F.col(side) == OPEN, F.coalesce("_class", F.lit(RARE))).otherwise(F.col(side))
        pairs = pairs.join(known, word, "left").withColumn(f"_{side}", found).drop("_class")
    return pairs


@dataclass
class ClassModel:
    """``words`` are sorted hashes with their ``counts`` and ``numbers``."""

    words: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    word_class: np.ndarray  # by number
    transition: np.ndarray  # log10 probability of a class after another
    class_total: np.ndarray
    n_tokens: int
    n_words: int

    def find(self, stream: np.ndarray) -> np.ndarray:
        """Where each word stands in ``words``; -1 if it doesn't."""
        if not len(self.words):
            return np.full(len(stream), -1)
        at = np.minimum(np.searchsorted(self.words, stream), len(self.words) - 1)
        return np.where(self.words[at] == stream, at, -1)

    def classes(self, stream: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Class of each word found ``at`` a place in ``words``; OPEN for others but the end."""
        number = self.numbers[at] if len(self.numbers) else np.full(len(at), RARE)
        return np.where(stream == END_WORD, END, np.where(at >= 0, self.word_class[number], OPEN))

    def share(self, count: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Log10 share of words in their class; the end and unseen words have theirs alone."""
        alone = (classes == END) | (classes == RARE)
        return np.log10(np.where(alone, 1, np.maximum(count, 1) - DISCOUNT) / np.where(alone, 1, np.maximum(self.class_total[classes], 1)))

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
        """Tokens, known tokens, unigram and class score per text, and the pairs with words
        that weren't sent (flat, and their number per text), scored as unseen."""
        stream, n = tokens(texts)
        first, at = np.cumsum(n) - n, self.find(stream)
        known = at >= 0
        count = np.where(known, self.counts[at] if len(self.counts) else 0, 0).astype(np.float64)
        found = self.classes(stream, at)
        classes = np.where(found == OPEN, RARE, found)
        scores = np.add.reduceat(self.share(count, classes) + self.transition[neighbours(stream, n, classes)[1], classes], first)
        base = np.add.reduceat(np.log10((count + 1) / (self.n_tokens + self.n_words + 1)), first)
        out, pairs = open_pairs(stream, n, found)
        return n, np.add.reduceat(known.astype(np.int64), first), base, scores, pairs, np.add.reduceat(out.astype(np.int64), first)


def _counted(values: Iterator[np.ndarray], name: str) -> Iterator[pa.RecordBatch]:
    for v in values:
        found, n = np.unique(v, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=[name, "n"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
    for batch in batches:
        yield from blocks(strings(batch.column(0)))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n``, its occurrences in the single column of ``texts``."""
    counted = texts.mapInArrow(lambda batches: _counted((tokens(t)[0] for t in _texts(batches)), "word"), "word long, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def least_count(sizes: list[tuple[int, int]], most: int) -> int:
    """The smallest count that at most ``most`` words reach, from (count, words) pairs."""
    least, total = 1 << 62, 0
    for n, words in sorted(sizes, reverse=True):
        total += words
        if total > most:
            break
        least = n
    return least


def most_frequent(counts: DataFrame, sizes: list[tuple[int, int]], most: int) -> np.ndarray:
    """Sorted hashes of the ``most`` most frequent words; among equal counts the smallest go first."""
    enough = least_count(sizes, most)
    next_count = max((n for n, _ in sizes if n < enough), default=0)
    words = counts.where((F.col("word") != END_WORD) & (F.col("n") >= next_count))
    return np.sort(words.orderBy(F.desc("n"), "word").limit(most).select("word").toArrow()["word"].to_numpy())


def best_class(around: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """The class that fits best to the classes before and after each word (``around``)."""
    # How much more often classes meet than by chance, smoothed.
    chance = np.outer(follows.sum(1) + 1, follows.sum(0) + 1) / (follows.sum() + len(follows))
    ties = np.log((follows + 0.1) / (chance + 0.1))
    return (around[0] @ ties + around[1] @ ties.T)[:, 2:].argmax(1) + 2


def cluster(pairs: DataFrame, n_numbers: int, classes: int = CLASSES, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Class of every word number, and how often each class follows another.

    ``pairs`` counts neighbouring word numbers (``a``, ``b``, ``n``).  The end and the rare
    words keep classes of their own.  Each round counts the classes around every word in
    Spark; those counts, words by classes, are all that reaches the driver.
    """
    spark = pairs.sparkSession
    word_class = np.arange(n_numbers) % (classes - 2) + 2
    word_class[[END, RARE]] = END, RARE
    for turn in range(rounds + 1):
        table = spark.createDataFrame(pa.table({"word": np.arange(n_numbers), "class": word_class}))
        around = np.zeros((2, n_numbers, classes))
        for side, (word, other) in enumerate((("b", "a"), ("a", "b"))):
            seen = pairs.join(F.broadcast(table.withColumnRenamed("word", other)), other).groupBy(word, "class").agg(F.sum("n").alias("n")).toArrow()
            around[side][seen[word].to_numpy(), seen["class"].to_numpy()] = seen["n"].to_numpy()
        follows = np.zeros((classes, classes))
        np.add.at(follows.T, word_class, around[0])
        if turn == rounds:
            return word_class, follows
        best = best_class(around, follows)
        moving = np.arange(n_numbers) % 2 == turn % 2
        moving[[END, RARE]] = False
        word_class = np.where(moving, best, word_class)
    raise AssertionError


def join_classes(texts: DataFrame, numbered: Callable[[np.ndarray], np.ndarray], word_class: np.ndarray, follows: np.ndarray) -> DataFrame:
    """``word``, ``n`` and ``class`` of all words that ``numbered`` calls RARE, each in the class
    that fits best to its neighbours in all ``texts``."""
    classes = len(follows)

    def around(texts: list[str]) -> pa.RecordBatch:
        stream, n = tokens(texts)
        own = word_class[numbered(stream)]
        sides = neighbours(stream, n, own)[1] * classes + np.append(own[1:], END)
        rare = own == RARE
        found = pa.table({"word": stream[rare], "sides": sides[rare]}).group_by(["word", "sides"]).aggregate([([], "count_all")])
        return found.select(["word", "sides", "count_all"]).rename_columns(["word", "sides", "n"])

    def fitting(seen: pa.Array) -> pa.Array:
        word, flat = seen.value_parent_indices().to_numpy(), seen.flatten()
        sides, n = flat.field("sides").to_numpy(), flat.field("n").to_numpy()
        count = lambda side: np.bincount(word * classes + side, n, len(seen) * classes).reshape(-1, classes)
        return pa.array(best_class((count(sides // classes), count(sides % classes)), follows))

    found = texts.mapInArrow(lambda batches: (b for t in _texts(batches) for b in around(t).to_batches()), "word long, sides long, n long")
    # Dealt by word once, for both groupings.
    found = found.repartition("word").groupBy("word", "sides").agg(F.sum("n").alias("n"))
    found = found.groupBy("word").agg(F.sum("n").alias("n"), F.collect_list(F.struct("sides", "n")).alias("seen"))
    return found.select("word", "n", F.arrow_udf(fitting, "long")("seen").alias("class"))


def count_transitions(texts: DataFrame, model: ClassModel, counts: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows another, over all words of ``texts``."""
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def pairs(texts: list[str]) -> Iterator[pa.RecordBatch]:
        stream, n = tokens(texts)
        own = sent.value.classes(stream, sent.value.find(stream))
        out, columns = open_pairs(stream, n, own)
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.ones(len(columns[0]), np.int64))], names=names)
        code, times = np.unique((neighbours(stream, n, own)[1] * classes + own)[~out], return_counts=True)
        none = np.zeros(len(code), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (none, none, code // classes, code % classes, times)], names=names)

    names = ["a", "b", "before", "after", "n"]
    found = cut_lineage(texts.mapInArrow(lambda batches: (b for t in _texts(batches) for b in pairs(t)), "a long, b long, before long, after long, n long"))
    closed = (F.col("before") != OPEN) & (F.col("after") != OPEN)
    looked_up = look_up(found.where(~closed), counts).select(F.col("_before").alias("before"), F.col("_after").alias("after"), "n")
    seen = found.where(closed).select("before", "after", "n").unionByName(looked_up).groupBy("before", "after").agg(F.sum("n").alias("n")).toArrow()
    follows = np.zeros((classes, classes))
    follows[seen["before"].to_numpy(), seen["after"].to_numpy()] = seen["n"].to_numpy()
    return follows


def transitions(follows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Probability of a class after another, from their counts and the ``words`` in each class.

    What discounting takes from the words of all classes goes to RARE, the unseen words.  These
    are followed by what follows the classes, each weighted by its number of words.
    """
    total = follows.sum(0)
    share = (total + 1) / (total.sum() + len(total))
    chance = (follows + SMOOTHING * share) / (follows.sum(1, keepdims=True) + SMOOTHING)
    chance[RARE] = (chance[RARE] + words @ chance) / (1 + words.sum())
    chance[:, RARE] += chance @ (DISCOUNT * words / np.maximum(total, 1))
    return chance


def train(docs: DataFrame, text_column: str = "text", classes: int = CLASSES, clustered_words: int = CLUSTERED_WORDS, sent_words: int = SENT_WORDS) -> tuple[ClassModel, DataFrame]:
    """The model learned from every text of ``docs``, and the count and class of all words.

    The ``clustered_words`` most frequent words found the classes.  Null counts as empty text.
    """
    spark, texts = docs.sparkSession, docs.select(F.coalesce(F.col(text_column), F.lit("")))
    counts = cut_lineage(count_words(texts))
    sizes = [(r["n"], r["words"]) for r in counts.where(F.col("word") != END_WORD).groupBy("n").agg(F.count("*").alias("words")).collect()]
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    clustered = np.sort(np.append(most_frequent(counts, sizes, clustered_words), END_WORD))
    their = np.where(clustered == END_WORD, END, np.cumsum(clustered != END_WORD) + 1)
    n_numbers = len(clustered) + 1

    def numbered(stream: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(clustered, stream), len(clustered) - 1)
        return np.where(clustered[at] == stream, their[at], RARE)

    def pair_codes(texts: list[str]) -> np.ndarray:
        stream, n = tokens(texts)
        number = numbered(stream)
        return neighbours(stream, n, number)[1] * n_numbers + number

    coded = texts.mapInArrow(lambda batches: _counted((pair_codes(t) for t in _texts(batches)), "pair"), "pair long, n long")
    pairs = coded.groupBy("pair").agg(F.sum("n").alias("n")).select(F.floor(F.col("pair") / n_numbers).alias("a"), (F.col("pair") % n_numbers).alias("b"), "n")
    word_class, follows = cluster(cut_lineage(pairs), n_numbers, classes)
    founders = counts.join(F.broadcast(spark.createDataFrame(pa.table({"word": clustered, "class": word_class[their]}))), "word")
    counts = cut_lineage(founders.select("word", "n", "class").unionByName(join_classes(texts, numbered, word_class, follows)))

    sent = counts.where((F.col("n") >= least_count(sizes, sent_words)) | (F.col("word") == END_WORD)).toArrow().sort_by("word")
    words = sent["word"].to_numpy()
    numbers = np.where(words == END_WORD, END, np.cumsum(words != END_WORD) + 1).astype(np.int32)
    word_class = np.append([END, RARE], sent["class"].to_numpy()[words != END_WORD])
    model = ClassModel(words, sent["n"].to_numpy(), numbers, word_class, np.zeros((classes, classes)), np.zeros(classes), int(n_tokens), int(n_words))
    follows, members = count_transitions(texts, model, counts, classes), np.zeros(classes)
    for r in counts.where(F.col("word") != END_WORD).groupBy("class").agg(F.count("*").alias("words")).collect():
        members[r["class"]] = r["words"]
    return replace(model, transition=np.log10(transitions(follows, members)), class_total=follows.sum(0)), counts


def score_texts(docs: DataFrame, model: ClassModel, counts: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every whole text under the class model.

    Returns one row per input row, null and repeated ids too: the id, ``n_tokens`` (words and
    the end), ``n_known`` (those that training saw), ``base_score`` (from add-one word counts)
    and ``score``.  A null or empty text is scored as its end alone.  Other columns of
    ``docs`` play no part.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    names = ["a", "b", "before", "after"]

    def score(texts: pa.Array) -> pa.Array:
        parts = [sent.value.score(b) for b in blocks(strings(texts))]
        n, known, base, scores, n_open = (np.concatenate([p[k] for p in parts] or [np.zeros(0, t)]) for k, t in ((0, int), (1, int), (2, float), (3, float), (5, int)))
        pairs = pa.StructArray.from_arrays([pa.array(np.concatenate([p[4][k] for p in parts] or [np.zeros(0, int)])) for k in range(4)], names=names)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_open)).astype(np.int32)), pairs)
        return pa.StructArray.from_arrays([pa.array(n), pa.array(known), pa.array(base), pa.array(scores), lists], names=["n_tokens", "n_known", "base", "score", "open"])

    def gained(before: pa.Array, after: pa.Array, found_before: pa.Array, found_after: pa.Array, n: pa.Array) -> pa.Array:
        before, after, found_before, found_after, n = (c.to_numpy(zero_copy_only=False) for c in (before, after, found_before, found_after, n))
        unseen = sent.value.transition[np.where(before == OPEN, RARE, before), np.where(after == OPEN, RARE, after)]
        own = np.where(after == OPEN, sent.value.share(n, found_after), 0)
        return pa.array(sent.value.transition[found_before, found_after] - unseen + own)

    scored = F.arrow_udf(score, "n_tokens long, n_known long, base double, score double, open array<struct<a: long, b: long, before: long, after: long>>").asNondeterministic()
    rows = docs.select(F.col(id_column).alias("_id"), scored(F.coalesce(F.col(text_column), F.lit(""))).alias("_s"))
    rows = cut_lineage(rows.select("_id", "_s.*", F.monotonically_increasing_id().alias("_row")))
    # Words with counts too small to be sent everywhere: what knowing them adds.
    pairs = look_up(rows.select("_row", F.inline("open")), counts)
    count = F.when(F.col("after") == OPEN, F.coalesce("_n", F.lit(0))).otherwise(0)
    pairs = pairs.withColumn("_n", count).withColumn("_gain", F.arrow_udf(gained, "double")("before", "after", "_before", "_after", "_n"))
    gain = pairs.groupBy("_row").agg(F.count_if(F.col("_n") > 0).alias("_known"), F.sum(F.log10(F.col("_n") + 1)).alias("_base"), F.sum("_gain").alias("_score"))
    add = lambda column, more: (F.col(column) + F.coalesce(F.col(more), F.lit(0))).alias
    return rows.join(gain, "_row", "left").select(
        F.col("_id").alias(id_column), "n_tokens", add("n_known", "_known")("n_known"), add("base", "_base")("base_score"), add("score", "_score")("score")
    )
