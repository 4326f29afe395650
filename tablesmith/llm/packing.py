"""Packing documents into training sequences of several context lengths.

Documents are routed by length to tiers whose windows are 256, 512, 1,024 or 2,048 tokens;
longer ones first fill whole windows of the largest size.  The longest tier is packed first.
Each of its windows takes one long document, and the gap behind it is filled from the
shorter tiers, with whole documents while they fit and then with part of one.  What is left
is packed in its own tier, so short documents stay whole where they can.  Windows are
gathered into step groups of one context length and equal numbers of tokens.

Every input partition is packed on its own while it is read: documents need no shuffle, a
task keeps one batch in memory, and only the last window of a partition can be part-filled.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm import bytepair

TIERS = (2048, 1024, 512, 256)
STEP_TOKENS = 65_536
PIECES = "start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long, context_length int, step_id long"


class Packer:
    """Packs runs of tokens; a run is (length, number, document, start, document's length).

    ``first_id`` is the first sequence and step number to give out.
    """

    def __init__(self, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS, first_id: int = 0):
        self.tiers, self.step_tokens = sorted(tiers, reverse=True), step_tokens
        self.pool: dict[int, list[tuple]] = {t: [] for t in self.tiers}
        self.sequence = self.step = first_id
        self.steps: dict[int, tuple[int, int]] = {}
        self.added = 0
        self.out: list[tuple] = []

    def add(self, doc: object, n: int) -> None:
        """Route a document of ``n`` tokens; whole windows of the longest tier leave at once."""
        whole, longest = n // self.tiers[0], self.tiers[0]
        for i in range(whole):
            self.emit([(longest, 0, doc, i * longest)], longest)
        if n % longest:
            self.keep(n % longest, doc, whole * longest)

    def keep(self, n: int, doc: object, start: int) -> None:
        self.added += 1
        tier = next(t for t in reversed(self.tiers) if n <= t)
        insort(self.pool[tier], (n, self.added, doc, start), key=lambda x: x[:2])

    def take(self, most: int, tier: int) -> tuple | None:
        """The longest run of at most ``most`` tokens, from ``tier`` or a shorter one; if all
        are longer, part of the shortest."""
        for t in self.tiers:
            if t <= tier and self.pool[t]:
                at = bisect_right(self.pool[t], most, key=lambda x: x[0])
                if at:
                    return self.pool[t].pop(at - 1)
        for t in reversed(self.tiers):
            if t <= tier and self.pool[t]:
                n, _, doc, start = self.pool[t].pop(0)
                self.keep(n - most, doc, start + most)
                return most, 0, doc, start
        return None

    def pack(self) -> None:
        """Close every window that can be filled; less than one window stays in the pool."""
        for tier in self.tiers:
            while self.pool[tier]:
                window, gap = [self.pool[tier].pop()], tier
                gap -= window[0][0]
                while gap and (run := self.take(gap, tier)):
                    window.append(run)
                    gap -= run[0]
                if gap:
                    for n, _, doc, start in window:
                        self.keep(n, doc, start)
                    return
                self.emit(window, tier)

    def finish(self) -> None:
        """Put the runs that are left into one part-filled sequence."""
        self.pack()
        if rest := [run for t in self.tiers for run in self.pool[t]]:
            self.emit(rest, self.tiers[0])
            self.pool = {t: [] for t in self.tiers}

    def emit(self, window: list[tuple], context: int) -> None:
        step, left = self.steps.get(context, (0, 0))
        if not left:
            step, left = self.step, max(1, self.step_tokens // context)
            self.step += 1
        self.steps[context] = step, left - 1
        offset = 0
        for n, _, doc, start in window:
            self.out.append((doc, start, n, self.sequence, offset, context, step))
            offset += n
        self.sequence += 1


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text", tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS
) -> DataFrame:
    """One row per piece of a document in a training sequence.

    A document is the token ids of its whole text followed by ``end_id``; a null or empty
    text is that id alone.  ``start`` counts the document's ids before the piece, ``offset``
    the ids before it in its sequence, and ``tokens`` holds its ids as little-endian 32-bit
    integers.  ``context_length`` is the window's size and ``step_id`` groups windows of one
    size that make up a training step.  Rows with null or repeated ids are packed like any
    other; an empty table gives no rows; other columns of ``docs`` play no part.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(tiers, step_tokens, TaskContext.get().partitionId() << 33)
        pairs = bytepair.load(tokenizer)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            texts = bytepair.strings(batch.column(1))
            done = 0
            for block in bytepair.blocks(texts, 4_000_000):
                flat, counts = pairs.encode(block)
                ends = np.cumsum(counts).tolist()
                for doc_id, a, b in zip(ids[done:], [0, *ends], ends):
                    tokens = np.append(flat[a:b], np.int32(end_id)).astype("<u4")
                    packer.add((doc_id, tokens), len(tokens))
                done += len(block)
                packer.pack()
                yield from drain(packer)
        packer.finish()
        yield from drain(packer)

    def drain(packer: Packer) -> Iterator[pa.RecordBatch]:
        rows, packer.out = packer.out, []
        if rows:
            doc, start, length, sequence, offset, context, step = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([d[0] for d in doc], kind),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array([d[1][a : a + n].tobytes() for d, a, n in zip(doc, start, length)], pa.binary()),
                    pa.array([len(d[1]) for d in doc], pa.int64()),
                    pa.array(sequence, pa.int64()),
                    pa.array(offset, pa.int64()),
                    pa.array(context, pa.int32()),
                    pa.array(step, pa.int64()),
                ],
                names=names,
            )

    source = docs.select(F.col(id_column).alias("_id"), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[source.dtypes[0][1]]
    names = [id_column, *(c.strip().split(" ")[0] for c in PIECES.split(","))]
    return source.mapInArrow(pack, f"`{id_column}` {source.dtypes[0][1]}, {PIECES}")
