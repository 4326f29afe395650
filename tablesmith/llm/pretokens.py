"""Word splitting of byte-level BPE tokenizers as a finite-state machine run in parallel.

The split pattern these tokenizers use (contractions, letter runs, number runs, other runs,
each with an optional leading space, and white space) is a regular language, so a small
automaton over character classes can mark where words begin.  A text of any length is cut
into short chunks.  For every chunk the map from each possible entry state to the exit state
is worked out at once for all chunks, the maps are composed by a parallel prefix scan, and
with the entry states known a second pass marks the word starts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import regex

# Character classes.
LETTER, NUMBER, OTHER, SPACE, BLANK, QUOTE, C_STMD, C_E, C_L, C_RV, END = range(11)
N_CLASSES = 11
# States: what the open word looks like.
START, IN_LETTERS, IN_NUMBERS, IN_OTHER, ONE_SPACE, ONE_BLANK, MORE_SPACE, MORE_BLANK, AFTER_QUOTE, QUOTE_RV, QUOTE_L = range(11)
N_STATES = 11
# Output bits: a word begins at this character / at the one before it.
HERE, BEFORE = 1, 2

CHUNK = 64


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and output bits for every (class, state)."""
    letters = (LETTER, C_STMD, C_E, C_L, C_RV)
    opened = {NUMBER: IN_NUMBERS, OTHER: IN_OTHER, SPACE: ONE_SPACE, BLANK: ONE_BLANK, QUOTE: AFTER_QUOTE, END: START}
    opened |= {c: IN_LETTERS for c in letters}
    joined = {NUMBER: IN_NUMBERS, OTHER: IN_OTHER, QUOTE: IN_OTHER} | {c: IN_LETTERS for c in letters}
    step = np.zeros((N_CLASSES, N_STATES), np.uint8)
    out = np.zeros((N_CLASSES, N_STATES), np.uint8)
    for c in range(N_CLASSES):
        for s in range(N_STATES):
            to, bits = opened[c], HERE
            if s == IN_LETTERS and c in letters or s == IN_NUMBERS and c == NUMBER or s == IN_OTHER and c in (OTHER, QUOTE):
                to, bits = s, 0
            elif s in (ONE_SPACE, ONE_BLANK, MORE_SPACE, MORE_BLANK) and c in (SPACE, BLANK):
                to, bits = (MORE_SPACE if c == SPACE else MORE_BLANK), 0
            elif s == ONE_SPACE and c in joined:
                to, bits = joined[c], 0
            elif s == MORE_SPACE and c in joined:  # the last space leaves the run and leads the word
                to, bits = joined[c], BEFORE
            elif s == MORE_BLANK and c in joined:  # the last blank stands alone
                bits = BEFORE | HERE
            elif s == AFTER_QUOTE:
                if c == C_STMD:
                    to, bits = START, 0
                elif c == C_RV:
                    to, bits = QUOTE_RV, 0
                elif c == C_L:
                    to, bits = QUOTE_L, 0
                elif c in (OTHER, QUOTE):
                    to, bits = IN_OTHER, 0
            elif s in (QUOTE_RV, QUOTE_L):
                if (s, c) in ((QUOTE_RV, C_E), (QUOTE_L, C_L)):
                    to, bits = START, 0
                else:  # no contraction: its letter began a word
                    to, bits = (IN_LETTERS, BEFORE) if c in letters else (to, BEFORE | HERE)
            step[c, s], out[c, s] = to, bits
    return step, out


# Both tables by class * N_STATES + state, as translation tables for byte strings.
NEXT_TABLE, OUT_TABLE = (t.tobytes().ljust(256, b"\0") for t in _automaton())


def _look_up(table: bytes, at: np.ndarray) -> np.ndarray:
    """``table`` at every position of a byte array; translating bytes beats array indexing."""
    return np.frombuffer(at.tobytes().translate(table), np.uint8).reshape(at.shape)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every Unicode code point."""
    points = np.arange(0x110000, dtype=np.uint32)
    points = points[(points < 0xD800) | (points > 0xDFFF)]
    every = points.astype("<u4").tobytes().decode("utf-32-le")
    table = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", BLANK)):
        for m in regex.finditer(pattern, every):
            table[points[m.start() : m.end()]] = kind
    for chars, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", C_STMD), ("e", C_E), ("l", C_L), ("rv", C_RV)):
        table[[ord(c) for c in chars]] = kind
    return table


def compose_scan(maps: np.ndarray) -> np.ndarray:
    """Inclusive prefix composition of state maps, one per row, in log2(rows) rounds."""
    maps, gap = maps.copy(), 1
    while gap < len(maps):
        maps[gap:] = np.take_along_axis(maps[gap:], maps[:-gap], axis=1)
        gap *= 2
    return maps


def word_starts(classes: np.ndarray) -> np.ndarray:
    """Flags the characters at which a word begins; an END character is flagged as well.

    ``classes`` is a stream of character classes in which END follows every text.
    """
    n = len(classes)
    rows = -(-n // CHUNK) or 1
    padded = np.full(rows * CHUNK, END, np.uint8)
    padded[:n] = classes
    steps = np.ascontiguousarray(padded.reshape(rows, CHUNK).T) * np.uint8(N_STATES)
    # Exit state of every chunk for every entry state.
    maps = np.tile(np.arange(N_STATES, dtype=np.uint8), (rows, 1))
    for c in steps:
        maps = _look_up(NEXT_TABLE, c[:, None] + maps)
    entry = np.zeros(rows, np.uint8)
    entry[1:] = compose_scan(maps)[:-1, START]
    bits = np.empty((CHUNK, rows), np.uint8)
    for j, c in enumerate(steps):
        at = c + entry
        bits[j] = _look_up(OUT_TABLE, at)
        entry = _look_up(NEXT_TABLE, at)
    bits = bits.T.ravel()[:n]
    starts = (bits & HERE).astype(bool)
    starts[:-1] |= (bits[1:] & BEFORE).astype(bool)
    return starts


def word_starts_by_neighbours(classes: np.ndarray) -> np.ndarray:
    """The flags of ``word_starts``, from each character and its neighbours alone.

    Cheaper where no state is needed: a word begins where the kind of character changes,
    except behind a single space, and contractions are patched in afterwards.
    """
    kind = _look_up(KIND_TABLE, classes)
    blank = kind == BLANK
    same = kind[1:] == kind[:-1]
    starts = np.ones(len(classes), bool)
    starts[1:] = ~(same | (classes[:-1] == SPACE) & (classes[1:] != END))
    starts[:-1] |= blank[:-1] & ~blank[1:] & (classes[1:] != END)
    starts |= classes == END
    quotes = np.flatnonzero((classes[:-1] == QUOTE) & starts[:-1])
    if len(quotes):
        a = classes[quotes + 1]
        b = classes[np.minimum(quotes + 2, len(classes) - 1)]
        for hit, size in ((a == C_STMD, 2), ((a == C_RV) & (b == C_E) | (a == C_L) & (b == C_L), 3)):
            at = quotes[hit]
            starts[at + 1] = False
            starts[at + size] = True
    return starts


KIND_TABLE = bytes({C_STMD: LETTER, C_E: LETTER, C_L: LETTER, C_RV: LETTER, SPACE: BLANK, QUOTE: OTHER}.get(c, c) for c in range(N_CLASSES)).ljust(256, b"\0")


class WordStream:
    """Texts joined into one UTF-8 buffer with the byte offsets of their words.

    Word ``i`` covers ``length[i]`` bytes of ``data`` from ``start[i]``.  A text is split at
    ``special`` first: ``piece`` numbers the parts, ``owner`` names each part's text, and
    ``special_after`` lists the parts that such a string follows.
    """

    def __init__(self, texts: list[str], special: str | None = None, starts=word_starts):
        pieces, owner, self.special_after = [], [], []
        for i, text in enumerate(texts):
            if special and special in text:
                parts = text.split(special)
                self.special_after += [len(pieces) + k for k in range(len(parts) - 1)]
                pieces += parts
                owner += [i] * len(parts)
            else:
                pieces.append(text)
                owner.append(i)
        joined = "\0".join(pieces) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1) - 1
        classes = character_classes()[points]
        classes[ends] = END
        cuts = np.flatnonzero(starts(classes))
        self.data = np.frombuffer(joined.encode(), np.uint8)
        if len(self.data) != len(points):
            width = np.ones(len(points), np.uint8)
            for limit in (0x80, 0x800, 0x10000):
                width += points >= limit
            at = np.cumsum(width, dtype=np.int64) - width
            cuts, ends = at[cuts], at[ends]
        # A cut at a piece's closing character ends the last word and begins none.
        is_end = np.zeros(len(self.data), bool)
        is_end[ends] = True
        self.piece_end = is_end
        keep = ~is_end[cuts]
        nxt = np.append(cuts[1:], len(self.data))
        self.start, self.length = cuts[keep], (nxt - cuts)[keep]
        self.piece = np.repeat(np.arange(len(ends)), np.diff(np.searchsorted(self.start, ends), prepend=0))
        self.owner = np.asarray(owner, np.int64)
        self.n_texts = len(texts)


def distinct_spans(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of one span per distinct content, and each span's position among them.

    Spans of up to seven bytes are told apart by their bytes and length packed into one
    integer.  Longer ones are matched by a 64-bit polynomial hash and then compared byte by
    byte; a span that differs from the one of equal hash stays its own.
    """
    n = len(start)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data), "<u8", padded, strides=(1,))
    short = np.minimum(length, 7).astype(np.uint64)
    key = words[start] & ((np.uint64(1) << (short * np.uint64(8))) - np.uint64(1)) | short << np.uint64(56)
    long = np.flatnonzero(length > 7)
    if len(long):
        key[long] = span_hashes(data, start[long], length[long]) | np.uint64(1 << 63)
    order = np.argsort(key)
    ranked = key[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    first = order[new]
    which = np.empty(n, np.int64)
    which[order] = np.cumsum(new) - 1
    if len(long):
        twin = first[which[long]]
        other = twin != long
        long, twin = long[other], twin[other]
        same = length[long] == length[twin]
        size = np.minimum(length[long], length[twin])
        at = span_positions(start[long], size)
        wrong = data[at] != data[at + np.repeat(start[twin] - start[long], size)]
        if wrong.any():
            same[np.repeat(np.arange(len(long)), size)[wrong]] = False
        if not same.all():
            odd = long[~same]
            which[odd] = len(first) + np.arange(len(odd))
            first = np.append(first, odd)
    return first, which


def span_hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of every span of ``data``."""
    power, inverse = _powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_WEIGHT[data] * power[: len(data)], out=total[1:])
    mixed = (total[start + length] - total[start]) * inverse[start] + length.astype(np.uint64)
    return mixed ^ mixed >> np.uint64(29)


def span_positions(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions covered by spans, one span after the other."""
    done = np.cumsum(length) - length
    return np.arange(int(length.sum()), dtype=np.int64) + np.repeat(start - done, length)


BYTE_WEIGHT = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of an odd multiplier and of its inverse modulo 2**64, grown by doubling."""
    base = 0x9E3779B97F4A7C15
    for i, b in enumerate((base, pow(base, -1, 2**64))):
        p = _POWERS[i]
        while len(p) <= n:
            p = np.concatenate([p, p * np.uint64(pow(b, len(p), 2**64))])
        _POWERS[i] = p
    return _POWERS
