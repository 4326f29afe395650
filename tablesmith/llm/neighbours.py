"""Approximate nearest neighbours by counting collisions of single projections.

Every vector is projected on a few random lines, and each line keeps its projections sorted.
A query opens a window around its own place on every line.  A vector that lies inside the
windows of enough lines is a candidate and is compared in full.  While the nearest vectors
found are farther away than the windows reach, all windows widen (virtual rehashing: the
sorted lines serve every radius).  Nearness is the cosine, so vectors are searched by their
directions.

The table is dealt into blocks of bounded size, and so are the queries; each pair of blocks
is one task's work and gives at most k rows per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 48
WIDTH = 2.0
# Share of lines on which a vector must collide.  One at the searched radius collides on a
# line with probability 0.68, one at right angles on 0.5 to 0.6 for the radii of interest.
THRESHOLD = 0.6
# Radii of the windows, as distances between directions; closer together where most lie.
RADII = (0.1, 0.3, 0.5, 0.7, 0.8, 0.9, 1.0, 1.1, 1.2, 1.3, 1.4, 1.7, 2.0)
# Rounding of the first, single-precision comparison.
SLACK = 1e-5
BLOCK_ROWS = 8_192
QUERY_ROWS = 2_048


class ProjectionIndex:
    """Sorted projections of the rows of ``vectors`` (no row may be zero)."""

    def __init__(self, vectors: np.ndarray, lines: int = LINES, seed: int = 11):
        self.vectors = np.ascontiguousarray(vectors, np.float64)
        self.norms = np.sqrt((self.vectors**2).sum(1))
        self.axes = np.random.default_rng(seed).standard_normal((vectors.shape[1], lines))
        directions = self.vectors / self.norms[:, None]
        self.rough = directions.astype(np.float32)
        places = (directions @ self.axes).T
        self.order = np.argsort(places, axis=1)
        self.sorted = np.take_along_axis(places, self.order, axis=1)

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k nearest rows of every query: query number, row and cosine, nearest first.

        Rows whose ``ids`` equal the query's ``own`` are left out; ties go to smaller ids.
        """
        norms = np.sqrt((queries**2).sum(1))
        places = (queries / norms[:, None]) @ self.axes
        # Ends of the window of every radius, line and query.
        ends = np.array(
            [
                [(np.searchsorted(s, p - WIDTH * r / 2), np.searchsorted(s, p + WIDTH * r / 2, side="right")) for s, p in zip(self.sorted, places.T)]
                for r in RADII
            ]
        )
        found = [self._one(q, n, ends[:, :, :, i], ids == own[i], ids, k) for i, (q, n) in enumerate(zip(queries, norms))]
        rows = [r for r, _ in found]
        return np.repeat(np.arange(len(queries)), [len(r) for r in rows]), np.concatenate([np.zeros(0, np.int64), *rows]), np.concatenate([np.zeros(0), *(c for _, c in found)])

    def _one(self, query: np.ndarray, norm: float, ends: np.ndarray, out: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        least = int(np.ceil(THRESHOLD * len(self.order)))
        counts, seen = np.zeros(len(ids), np.int64), out.copy()
        rows, cosines = np.zeros(0, np.int64), np.zeros(0)
        before = None
        for radius, now in zip(RADII, ends.tolist()):
            if before is None:
                new = [line[a:b] for line, (a, b) in zip(self.order, now)]
            else:
                new = [part for line, (a, b), (c, d) in zip(self.order, now, before) for part in (line[a:c], line[d:b])]
            before = now
            counts += np.bincount(np.concatenate(new), minlength=len(ids))
            rows, cosines = self._verify(query, norm, np.flatnonzero((counts >= least) & ~seen), rows, cosines, ids, k)
            seen |= counts >= least
            # Distance of directions from their cosine.
            if len(rows) == k and 2 - 2 * cosines[-1] <= radius**2:
                return rows, cosines
        return self._verify(query, norm, np.flatnonzero(~seen), rows, cosines, ids, k)

    def _verify(self, query, norm, new, rows, cosines, ids, k) -> tuple[np.ndarray, np.ndarray]:
        """Merge candidates into the k nearest by their exact cosine."""
        if not len(new):
            return rows, cosines
        rough = self.rough[new] @ (query / norm).astype(np.float32)
        if len(new) > k:
            new = new[rough >= np.partition(rough, -k)[-k] - SLACK]
        # Summed row by row, so that equal vectors have equal cosines.
        exact = (self.vectors[new] * query).sum(1) / (self.norms[new] * norm)
        rows, cosines = np.append(rows, new), np.append(cosines, exact)
        best = np.lexsort((ids[rows], -cosines))[:k]
        return rows[best], cosines[best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k nearest other vectors, by cosine, of every row that ``is_query`` selects.

    ``is_query`` is a condition on the id column.  Returns ``query_id``, ``rank`` from 1,
    the neighbour's id and ``score``, its exact cosine; ties go to smaller ids, and a query
    with fewer than k candidates gets them all.  Vectors that are null, zero, or hold null or
    non-finite components take no part, nor do rows without an id; vectors are compared with
    those of the same length.  Of rows that repeat an id, the smallest vector counts.  Other
    columns play no part.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    values = F.col("_vector")
    rows = vectors.select(F.col(id_column).alias("_id"), F.col(vector_column).cast("array<double>").alias("_vector"))
    rows = rows.where(F.col("_id").isNotNull() & F.forall(values, finite) & F.exists(values, lambda x: x != 0)).groupBy("_id").agg(F.min("_vector").alias("_vector"))
    rows = rows.withColumn("_query", is_query(F.col("_id")))
    size = rows.agg(F.count("*").alias("n"), F.count_if("_query").alias("queries")).first()
    blocks, query_blocks = -(-size.n // block_rows) or 1, -(-size.queries // QUERY_ROWS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n, salt: F.pmod(F.xxhash64("_id", F.lit(salt)), F.lit(n)).cast("int")
    stored = rows.select("_id", "_vector", F.size("_vector").alias("_length"), deal(blocks, "row").alias("_block"), every(query_blocks).alias("_part"))
    asked = rows.where("_query").select("_id", "_vector", F.size("_vector").alias("_length"), every(blocks).alias("_block"), deal(query_blocks, "query").alias("_part"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"query_id": pa.array([], pa.int64()), id_column: pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids, own = left["_id"].to_numpy(), right["_id"].to_numpy()
        query, row, cosine = ProjectionIndex(_matrix(left["_vector"])).search(_matrix(right["_vector"]), own, ids, k)
        return pa.table({"query_id": own[query], id_column: ids[row], "score": cosine})

    key = ["_length", "_block", "_part"]
    found = stored.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, f"query_id long, `{id_column}` long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_column))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", id_column, "score")
