"""Spelling variants: words one letter apart, found on a bit-sliced index of positions.

For every pair of a position and a letter, a bitset tells which words of a vocabulary have
that letter there.  A word is looked up letter by letter in all words at once: one bitset
holds those that agree so far, three more those with one error, of a letter replaced, left
out or put in.  The latter two read the positions to the left and right of the current one.

Two words with one error agree in their first or in their last half, so only words that share
a half need to meet.  Halves are hashed to blocks, and a block with many letters is cut into
slices; each slice is an index of bounded size, through which all words of the block pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.session import cut_lineage

LETTER_RUNS = "[A-Za-zÀ-ÿ]+"
SLICE_LETTERS = 16_384
QUERIES = 2_048
ONES = np.uint64(2**64 - 1)


def word_counts(docs: DataFrame, text_column: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts, A-Z in lower case."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_column, F.lit(LETTER_RUNS), F.lit(0))).alias("run"))
    runs = runs.where(F.length("run") >= min_length).groupBy("run").agg(F.count("*").alias("n"))
    return runs.groupBy(F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class _Words:
    """Words as one array of code points, with each word's start and length."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(self.length) - self.length


class PositionIndex:
    """Which words have a letter at a position, as bitsets over the words."""

    def __init__(self, words: list[str]):
        self.words, self.size = words, -(-len(words) // 64)
        of = _Words(words)
        number = np.arange(len(words))
        position = np.arange(len(of.codes)) - np.repeat(of.start, of.length)
        self.keys, self.sets = self._bitsets(position << 21 | of.codes, np.repeat(number, of.length))
        self.lengths, self.by_length = self._bitsets(of.length, number)

    def _bitsets(self, keys: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct keys and each one's bitset; an empty one follows."""
        found, at = np.unique(keys, return_inverse=True)
        sets = np.zeros((len(found) + 1, self.size), np.uint64)
        np.bitwise_or.at(sets, (at, words >> 6), np.uint64(1) << (words & 63).astype(np.uint64))
        return found, sets

    @staticmethod
    def _fetch(keys: np.ndarray, sets: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        at = np.searchsorted(keys, wanted)
        known = keys[np.minimum(at, len(keys) - 1)] == wanted
        return sets[np.where(known, at, len(keys))]

    def one_apart(self, queries: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of queries and of indexed words that differ from them by exactly one letter."""
        order = sorted(range(len(queries)), key=lambda i: -len(queries[i]))
        of = _Words([queries[i] for i in order])
        order = np.array(order)
        same_so_far = np.full((len(queries), self.size), ONES)
        replaced, left_out, put_in = (np.zeros_like(same_so_far) for _ in range(3))
        n, at = len(queries), 0
        while n:
            letters = of.codes[of.start[:n] + at]
            left, here, right = (self._fetch(self.keys, self.sets, (at + shift) << 21 | letters) for shift in (-1, 0, 1))
            put_in = (put_in | same_so_far) & right
            left_out = left_out & left | same_so_far
            replaced = replaced & here | same_so_far & ~here
            same_so_far = same_so_far & here
            at += 1
            going_on = int(np.searchsorted(-of.length[:n], -at))
            if going_on < n:
                done = slice(going_on, n)
                shorter, equal, longer = (self._fetch(self.lengths, self.by_length, np.array([at + d])) for d in (-1, 0, 1))
                near = left_out[done] & shorter | replaced[done] & equal | (put_in[done] | same_so_far[done]) & longer
                row, cell = np.nonzero(near)
                hit, bit = np.nonzero(np.unpackbits(near[row, cell].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                yield order[going_on + row[hit]], cell[hit] * 64 + bit
                n = going_on
                same_so_far, replaced, left_out, put_in = (s[:n] for s in (same_so_far, replaced, left_out, put_in))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words one letter apart, from rows sorted by block and slice with indexed words first."""
    key, words, counts, index = None, [], [], None

    def look_up(queries: list[str]) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(queries), QUERIES):
            some = queries[i : i + QUERIES]
            for query, word in index.one_apart(some):
                columns = [pa.array(some).take(pa.array(query)), pa.array(words).take(pa.array(word)), pa.array(np.array(counts)[word])]
                yield pa.RecordBatch.from_arrays(columns, names=["word", "near", "near_n"])

    def close() -> Iterator[pa.RecordBatch]:
        nonlocal index
        if words and index is None:
            index = PositionIndex(words)
            yield from look_up(words)

    for batch in batches:
        block, piece, passing = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        texts, n = batch.column(3).to_pylist(), batch.column(4).to_numpy()
        new = (block[1:] != block[:-1]) | (piece[1:] != piece[:-1]) | (passing[1:] != passing[:-1])
        cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if key != (block[a], piece[a]):
                yield from close()
                key, words, counts, index = (block[a], piece[a]), [], [], None
            if passing[a]:
                yield from close()
                if words:
                    yield from look_up(texts[a:b])
            else:
                words += texts[a:b]
                counts += n[a:b].tolist()
    yield from close()


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` of distinct words one inserted, deleted or replaced letter apart.

    ``near_n`` is the number ``n`` of the near word.  The pairs are dealt by ``word``.
    """
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    blocks = 8 * letters // SLICE_LETTERS + 1
    halves = []
    for shorter in (F.length("word"), F.length("word") - 1):
        half = F.floor(shorter / 2).cast("int")
        halves += [F.xxhash64(F.lit("first"), shorter, F.substring("word", F.lit(1), half)), F.xxhash64(F.lit("last"), shorter, F.right("word", shorter - half))]
    entries = words.select("word", "n", F.explode(F.array_distinct(F.array(*[F.pmod(h, F.lit(blocks)) for h in halves]))).alias("block"))
    slices = entries.groupBy("block").agg(F.ceil(F.sum(F.length("word")) / SLICE_LETTERS).alias("slices"))
    own = F.pmod(F.xxhash64("word"), F.col("slices"))
    rows = entries.join(slices, "block").withColumn("own", own).select("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"), "own", "word", "n")
    rows = rows.select("block", "slice", (F.col("slice") != F.col("own")).alias("passing"), "word", "n")
    found = rows.repartition("block", "slice").sortWithinPartitions("block", "slice", "passing").mapInArrow(_pairs, "word string, near string, near_n long")
    return found.repartition("word").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends."""
    links = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        # Each round doubles the steps taken.  A form is twice as frequent as its word, so few rounds do.
        moved = cut_lineage(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = moved.drop("moved")
        if not moved.where("moved").limit(1).count():
            return links


def spelling_variants(docs: DataFrame, text_column: str = "text", min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """The words of all texts, each with the more frequent word that it probably is a variant of.

    Words are runs of Latin letters, A-Z in lower case, with at least ``min_length`` letters and
    ``min_count`` occurrences.  Two are near if one inserted, deleted or replaced letter turns
    one into the other.  A word's ``form`` is its most frequent near word (of several, the first
    in code-point order), if that is at least ``times`` (2 or more) as frequent.

    Returns per word: ``word``, ``form`` or null, ``root`` (where following forms ends; the word
    itself without a form), ``n``, ``n_near`` (near words) and ``form_n`` (the form's ``n``).
    Null texts have no words; other columns of ``docs`` play no part.
    """
    words = cut_lineage(word_counts(docs, text_column, min_length, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.minus_n") >= times * F.col("n")
    variants = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.minus_n")).alias("form_n"),
    )
    variants = cut_lineage(variants)
    roots = _roots(variants.where("form is not null"))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
