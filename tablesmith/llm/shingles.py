"""Word shingles of whole texts as sets of 64-bit hashes, and their MinHash signatures.

Words are runs of anything but white space (space, tab, line and page breaks), with A-Z in
lower case.  A text shorter than one shingle is a single shingle of all its words.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from tablesmith.llm.bytepair import blocks
from tablesmith.llm.pretokens import span_hashes

BLANKS = bytes(b in b" \t\n\x0b\x0c\r" for b in range(256))
MIX = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: Iterable[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text, sorted and flat, and their number per text."""
    found = [_block_sets(b, words) for b in blocks(texts)]
    return np.concatenate([np.zeros(0, np.uint64), *(f for f, _ in found)]), np.concatenate([np.zeros(0, np.int64), *(n for _, n in found)])


def word_spans(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts in lower case as bytes, start and length of their words, and words per text."""
    raw = [t.encode() for t in texts]
    joined = b" ".join(raw).lower() + b" "
    data = np.frombuffer(joined, np.uint8)
    blank = np.frombuffer(b"\1" + joined.translate(BLANKS), np.bool_)
    edge = np.flatnonzero(blank[1:] != blank[:-1])
    start, length = edge[::2], edge[1::2] - edge[::2]
    ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)) + 1)
    return data, start, length, np.diff(np.searchsorted(start, ends), prepend=0)


def _block_sets(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    data, start, length, n = word_spans(texts)
    one = span_hashes(data, start, length)
    size = np.maximum(n - words + 1, np.minimum(n, 1))
    first = np.cumsum(n) - n
    # Position k of each shingle: its word, or nothing behind the end of a short text.
    begin = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())
    last = np.repeat(first + n, size)
    shingle = np.zeros(len(begin), np.uint64)
    padded = np.append(one, np.zeros(words, np.uint64))
    for k in range(words):
        shingle = (shingle ^ np.where(begin + k < last, padded[begin + k], np.uint64(k + 1))) * MIX
        shingle ^= shingle >> np.uint64(32)
    owner = np.repeat(np.arange(len(texts)), size)
    order = np.lexsort((shingle, owner))
    shingle, owner = shingle[order], owner[order]
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
    return shingle[new], np.bincount(owner[new], minlength=len(texts))


def signatures(shingles: np.ndarray, counts: np.ndarray, symbols: int, bits: int = 16, seed: int = 3) -> np.ndarray:
    """``symbols`` MinHash values of ``bits`` bits for every set; texts by symbols.

    Sets must not be empty.
    """
    factors = np.random.default_rng(seed).integers(0, 2**63, symbols, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    first = np.cumsum(counts) - counts
    out = np.empty((len(counts), symbols), np.uint16)
    for i, f in enumerate(factors):
        least = np.minimum.reduceat(shingles * f, first) if len(first) else np.zeros(0, np.uint64)
        out[:, i] = (least * MIX) >> np.uint64(64 - bits)
    return out

