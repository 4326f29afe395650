"""Byte-pair encoding and decoding of whole batches of texts by forced boundaries.

Two neighbouring bytes that stand together inside no token of the vocabulary can never be
merged, so a cut between them is certain.  Together with the word boundaries of the
tokenizer these cuts leave short fragments that repeat often.  Every distinct fragment of a
batch is encoded once, all of them side by side in array operations, and the results are
strung together again.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.pretokens import WordStream, distinct_spans, span_positions, word_starts_by_neighbours

NEVER = np.int32(2**31 - 1)
BLOCK_CHARS = 1_000_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, and its byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Tables of one byte-level BPE vocabulary."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        alphabet, model = byte_alphabet(), spec["model"]
        vocab = model["vocab"]
        extra = {t["id"]: t["content"] for t in spec.get("added_tokens", [])}
        self.tokens = [b""] * (max([*vocab.values(), *extra]) + 1)
        for token, i in vocab.items():
            self.tokens[i] = extra[i].encode() if i in extra else bytes(alphabet[c] for c in token)
        for i, text in extra.items():
            self.tokens[i] = text.encode()
        self.special, self.special_id = next(((t, i) for i, t in extra.items()), (None, -1))
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(vocab[a], vocab[b]): (r, vocab[a + b]) for r, (a, b) in enumerate(merges)}
        self.byte_ids = np.array([vocab[c] for c, _ in sorted(alphabet.items(), key=lambda x: x[1])], np.int32)
        # Pairs by key, for array look-ups; the merged token by rank.
        keys = np.array([a << 20 | b for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([m for _, m in self.ranks.values()], np.int32)
        grid = np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256)
        self._byte_ranks = self.rank(*grid)
        inside = np.zeros(65536, bool)
        for i, t in enumerate(self.tokens):
            if i not in extra:
                inside[[a << 8 | b for a, b in zip(t, t[1:])]] = True
        self.forced = ~inside
        self._token_size = np.array([len(t) for t in self.tokens], np.int64)
        self._token_start = np.cumsum(self._token_size) - self._token_size
        self._token_bytes = np.frombuffer(b"".join(self.tokens), np.uint8)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of every pair, NEVER where the pair isn't merged."""
        key = left.astype(np.int64) << 20 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], NEVER)

    def merge(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of every span of ``data``, flat, and the number of them per span.

        In each round every span merges its lowest-ranked pair wherever it occurs, which is
        the order byte-pair encoding prescribes; spans with no pair left drop out.
        """
        at = span_positions(start, length)
        owner = np.repeat(np.arange(len(start)), length)
        raw = data[at].astype(np.int32)
        ids = self.byte_ids[raw]
        rank = np.full(len(ids), NEVER)
        rank[:-1] = self._byte_ranks[raw[:-1] << 8 | raw[1:]]
        rank[np.cumsum(length) - 1] = NEVER
        done_ids, done_owner = [], []
        while len(ids):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            size = np.diff(first, append=len(ids))
            least = np.minimum.reduceat(rank, first)
            over = least == NEVER
            if over.any():
                out = np.repeat(over, size)
                done_ids.append(ids[out])
                done_owner.append(owner[out])
                ids, owner, rank = ids[~out], owner[~out], rank[~out]
                if not len(ids):
                    break
                size, least = size[~over], least[~over]
            hit = np.flatnonzero(rank == np.repeat(least, size))
            touching = np.flatnonzero(np.diff(hit) == 1)
            if len(touching):  # a run of one token: pair it up from the left
                run = np.cumsum(np.append(True, np.diff(hit) != 1)) - 1
                begin = np.flatnonzero(np.append(True, np.diff(run) > 0))
                hit = hit[(np.arange(len(hit)) - begin[run]) % 2 == 0]
            ids[hit] = self.merged[rank[hit]]
            last = np.append(owner[1:] != owner[:-1], True)
            ends = last[hit + 1]
            keep = np.ones(len(ids), bool)
            keep[hit + 1] = False
            now = np.cumsum(keep)[hit] - 1
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            inner = now[~ends]
            rank[now[ends]] = NEVER
            rank[inner] = self.rank(ids[inner], ids[inner + 1])
            before = now[now > 0]
            before = before[owner[before - 1] == owner[before]] - 1
            rank[before] = self.rank(ids[before], ids[before + 1])
        if not done_ids:
            return np.zeros(0, np.int32), np.zeros(len(start), np.int64)
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return ids[order], np.bincount(owner, minlength=len(start))

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, flat, and the number of them per text."""
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for block in blocks(texts):
            i, n = self._encode_block(block)
            ids.append(i)
            counts.append(n)
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_block(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = WordStream(texts, self.special, word_starts_by_neighbours)
        data = words.data
        # Closing characters of the pieces are spans of their own.
        cut = np.append(words.piece_end, True)
        cut[0] = True
        cut[1:] |= words.piece_end
        cut[1:-1] |= self.forced[data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]]
        cut[words.start] = True
        start = np.flatnonzero(cut[:-1])
        length = np.diff(start, append=len(data))
        piece_end = np.flatnonzero(words.piece_end[start])
        own = np.ones(len(start), bool)
        own[piece_end] = False
        piece = np.repeat(np.arange(len(piece_end)), np.diff(piece_end, prepend=-1))[own]
        start, length = start[own], length[own]
        first, which = distinct_spans(data, start, length)
        ids, size = self.merge(data, start[first], length[first])
        if words.special_after:  # a special string is one more fragment, behind its piece
            where = np.searchsorted(piece, np.array(words.special_after), side="right")
            which = np.insert(which, where, len(size))
            piece = np.insert(piece, where, words.special_after)
            ids, size = np.append(ids, np.int32(self.special_id)), np.append(size, 1)
        offset = np.cumsum(size) - size
        n = np.bincount(words.owner[piece], weights=size[which], minlength=len(texts)).astype(np.int64)
        return ids[span_positions(offset[which], size[which])], n

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts whose token ids are given flat, ``counts`` for each."""
        size = self._token_size[ids]
        joined = self._token_bytes[span_positions(self._token_start[ids], size)].tobytes()
        ends = np.append(0, np.cumsum(size))[np.cumsum(counts)].tolist()
        return [joined[a:b].decode("utf-8", "replace") for a, b in zip([0, *ends], ends)]


def strings(texts: pa.Array, at_once: int = 256) -> Iterator[str | None]:
    """The values of a text column, turned into strings a few at a time as they are read."""
    for i in range(0, len(texts), at_once):
        yield from texts.slice(i, at_once).to_pylist()


def blocks(texts: Iterable[str], chars: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Runs of texts of about ``chars`` characters; a longer text is a run of its own."""
    block, size = [], 0
    for t in texts:
        if block and size + len(t) > chars:
            yield block
            block, size = [], 0
        block.append(t)
        size += len(t)
    if block:
        yield block


@lru_cache(maxsize=2)
def load(path: str) -> BytePairs:
    """The vocabulary in ``path``, read once per process."""
    return BytePairs(path)


def token_ids(text: Column, tokenizer: str) -> Column:
    """Token ids of a text column as an array; null counts as empty text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, counts = load(tokenizer).encode(strings(texts))
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(ids))

    # Marked so that the optimizer doesn't copy the call into every expression that uses it.
    return encode.asNondeterministic()(F.coalesce(text, F.lit("")))


def decoded(ids: Column, tokenizer: str) -> Column:
    """The text of an array column of token ids; a null array gives empty text."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        pairs, texts = load(tokenizer), [pa.array([], pa.string())]
        for i in range(0, len(rows), 256):
            part = rows.slice(i, 256)
            counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            texts.append(pa.array(pairs.decode(part.flatten().to_numpy(zero_copy_only=False), counts), pa.string()))
        return pa.concat_arrays(texts)

    return decode(ids)


def encode_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    One row per input row: the id as given (null and repeated ids too), ``ids`` and
    ``decoded``.  A null or empty text gives an empty array and an empty text.  A special
    string of the vocabulary inside a text becomes its one token.  Other columns of ``docs``
    play no part.
    """
    encoded = docs.select(F.col(id_column), token_ids(F.col(text_column), tokenizer).alias("ids"))
    return encoded.withColumn("decoded", decoded(F.col("ids"), tokenizer))
