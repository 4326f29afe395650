"""Counting tokens with a compiled finite-state tokenizer, without building the tokens.

Two machines share the work.  The word automaton of ``pretokens`` finds the words: it works
on all chunks of a batch at once and joins them by a parallel prefix scan over state maps.
Inside a word a transducer reads bytes, and each of its transitions is annotated with the
number of tokens it adds.

A state of the transducer holds everything the bytes read so far can still influence: for
each place where the next token could begin, the token that ends there, how far into the
vocabulary's tree the bytes since then lead, and the difference in tokens.  A sequence of
tokens is the byte-pair encoding of its text exactly when each neighbouring pair is the
encoding of its own text, so the token that ends at a byte follows from the state alone.
States and transitions are compiled when first met.  ``MAX_TRANSITIONS`` bounds the memory:
past it the machine starts afresh, which changes no count.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.llm import bytepair
from tablesmith.llm.pretokens import WordStream, distinct_spans

MAX_TRANSITIONS = 800_000
SLOTS_LOG2 = 21
SPREAD = 0x9E3779B97F4A7C15
# Longer words are read one by one, shorter ones side by side.
SIDE_BY_SIDE = 48
# Bytes read between two looks at the size of the machine; with them the table can't fill up.
BYTES_AT_ONCE = 500_000


class Transducer:
    def __init__(self, pairs: bytepair.BytePairs):
        self.pairs = pairs
        self.single = pairs.byte_ids.tolist()
        # The vocabulary as a tree: node and byte -> node; node -> token, -1 where none ends.
        self.child: dict[int, int] = {}
        self.token = [-1]
        for i, t in enumerate(pairs.tokens):
            if i == pairs.special_id:
                continue
            node = 0
            for b in t:
                key = node << 8 | b
                if key not in self.child:
                    self.child[key] = len(self.token)
                    self.token.append(-1)
                node = self.child[key]
            self.token[node] = i
        parents = {k >> 8 for k in self.child}
        self.leads_on = [n in parents for n in range(len(self.token))]
        self.fits: dict[tuple[int, int], bool] = {}
        self.restart()

    def restart(self) -> None:
        """Forget the compiled states; the start state is number 0."""
        self.states = [((-1, 0, 0),)]
        self.number = {self.states[0]: 0}
        self.step: dict[int, tuple[int, int]] = {}
        self.fits.clear()
        # The same transitions as an open-addressing hash table, for many words at once.
        self.keys = np.full(1 << SLOTS_LOG2, -1, np.int64)
        self.to = np.zeros(1 << SLOTS_LOG2, np.int32)
        self.added = np.zeros(1 << SLOTS_LOG2, np.int8)

    def fit(self, left: int, right: int) -> bool:
        """Whether the two tokens are the encoding of their joined bytes."""
        if left < 0:
            return True
        known = self.fits.get((left, right))
        if known is None:
            known = self.fits[left, right] = self._encode(self.pairs.tokens[left] + self.pairs.tokens[right]) == [left, right]
        return known

    def _encode(self, data: bytes) -> list[int]:
        ids, ranks = [self.single[b] for b in data], self.pairs.ranks
        while len(ids) > 1:
            found = [(ranks[p][0], i) for i, p in enumerate(zip(ids, ids[1:])) if p in ranks]
            if not found:
                break
            i = min(found)[1]
            ids[i : i + 2] = [ranks[ids[i], ids[i + 1]][1]]
        return ids

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition from ``state`` on ``byte``: next state and tokens added."""
        alive, last = [], None
        for before, node, less in self.states[state]:
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            if last is None and self.token[node] >= 0 and self.fit(before, self.token[node]):
                last = self.token[node], less + 1
            if self.leads_on[node]:
                alive.append((before, node, less))
        token, added = last
        to = tuple((before, node, less - added) for before, node, less in alive) + ((token, 0, 0),)
        if to not in self.number:
            self.number[to] = len(self.states)
            self.states.append(to)
        key = state << 8 | byte
        self.step[key] = found = self.number[to], added
        slot = (key * SPREAD & 2**64 - 1) >> 64 - SLOTS_LOG2
        while self.keys[slot] >= 0:
            slot = slot + 1 & (1 << SLOTS_LOG2) - 1
        self.keys[slot], self.to[slot], self.added[slot] = key, *found
        return found

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Where the transitions lie in the hash table; missing ones are compiled."""
        at = (keys.astype(np.uint64) * np.uint64(SPREAD) >> np.uint64(64 - SLOTS_LOG2)).astype(np.int64)
        open_ = np.flatnonzero(self.keys[at] != keys)
        while len(open_):
            missing = open_[self.keys[at[open_]] < 0]
            if len(missing):
                for key in np.unique(keys[missing]).tolist():
                    if key not in self.step:
                        self.compile(key >> 8, key & 255)
            else:
                at[open_] = at[open_] + 1 & (1 << SLOTS_LOG2) - 1
            open_ = open_[self.keys[at[open_]] != keys[open_]]
        return at

    def count_words(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Tokens of many words, which read their bytes in step."""
        total = np.zeros(len(start), np.int64)
        part = np.cumsum(np.minimum(length, SIDE_BY_SIDE)) // BYTES_AT_ONCE
        for words in np.split(np.arange(len(start)), np.flatnonzero(np.diff(part)) + 1):
            if len(self.step) > MAX_TRANSITIONS:
                self.restart()
            total[words] = self._count_in_step(data, start[words], length[words])
        for i in np.flatnonzero(length > SIDE_BY_SIDE):
            total[i] = self.count(data[start[i] : start[i] + length[i]].tobytes())
        return total

    def _count_in_step(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        total = np.zeros(len(start), np.int64)
        order = np.argsort(-length)
        order = order[np.searchsorted(-length[order], -SIDE_BY_SIDE) :]
        at, ends = start[order], np.searchsorted(-length[order], -np.arange(SIDE_BY_SIDE + 1), side="left")
        state = np.zeros(len(order), np.int64)
        for j in range(SIDE_BY_SIDE):
            n = ends[j]
            if not n:
                break
            slot = self.slots(state[:n] << 8 | data[at[:n] + j])
            state[:n] = self.to[slot]
            total[order[:n]] += self.added[slot]
        return total

    def count(self, word: bytes) -> int:
        """Tokens of one word."""
        state = total = 0
        for b in word:
            found = self.step.get(state << 8 | b)
            if found is None:
                if len(self.step) > MAX_TRANSITIONS:  # go on from the same state in a new machine
                    here = self.states[state]
                    self.restart()
                    state = self.number.setdefault(here, len(self.states))
                    if state:
                        self.states.append(here)
                found = self.compile(state, b)
            state = found[0]
            total += found[1]
        return total

    def count_texts(self, texts: Iterable[str]) -> np.ndarray:
        """Tokens of every text."""
        return np.concatenate([np.zeros(0, np.int64), *(self._count_block(b) for b in bytepair.blocks(texts, 2_000_000))])

    def _count_block(self, texts: list[str]) -> np.ndarray:
        words = WordStream(texts, self.pairs.special)
        first, which = distinct_spans(words.data, words.start, words.length)
        tokens = self.count_words(words.data, words.start[first], words.length[first])
        total = np.bincount(words.owner[words.piece], weights=tokens[which], minlength=len(texts))
        total += np.bincount(words.owner[words.special_after], minlength=len(texts))
        return total.astype(np.int64)


@lru_cache(maxsize=1)
def machine(tokenizer: str) -> Transducer:
    """The transducer of the vocabulary in file ``tokenizer``, one per process."""
    return Transducer(bytepair.load(tokenizer))


def n_tokens(text: Column, tokenizer: str) -> Column:
    """Tokens of a text column; null counts as empty text."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(machine(tokenizer).count_texts(bytepair.strings(texts)))

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every whole text.

    One row per input row: the id as given (null and repeated ids too), ``n_bytes`` and
    ``n_tokens``.  A null or empty text has 0 of each.  A special string of the vocabulary
    inside a text counts as its one token.  Other columns of ``docs`` play no part.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column), text.alias("_text"))
    return rows.select(id_column, F.octet_length("_text").cast("long").alias("n_bytes"), n_tokens(F.col("_text"), tokenizer).alias("n_tokens"))
