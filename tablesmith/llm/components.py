"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.session import cut_lineage


def smallest_reachable(a: Iterable[int], b: Iterable[int]) -> dict[int, int]:
    """Every node of the links (a, b) and the smallest node it is connected with."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in zip(a, b):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    return {x: root(x) for x in parent}


def _as_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each batch as stars: from every node to the smallest it is connected with."""
    for batch in batches:
        found = smallest_reachable(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        nodes, roots = np.array([*found.items()], np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(nodes[nodes != roots]), pa.array(roots[nodes != roots])], names=["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, of all nodes with a link.

    ``links`` has two long columns.  Rounds of two steps turn the graph into stars: every
    node's larger neighbours, then its smaller ones, are linked to the smallest neighbour.
    The number of rounds grows with the logarithm of the longest path.  Minima are combined
    before the shuffle and joined back, so a node with very many links isn't gathered in one
    task.
    """
    a, b = links.columns
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).mapInArrow(_as_stars, "a long, b long").distinct()
    links = cut_lineage(pairs)
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = now
        # Larger neighbours go to the smallest neighbour, or to the node itself.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Smaller neighbours and the node itself go to the smallest neighbour.
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = cut_lineage(moved.union(least.select("a", "least")).distinct())
