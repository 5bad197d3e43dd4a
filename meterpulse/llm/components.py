"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterpulse.llm.common import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has a smaller one.

    ``edges`` has two long columns ``a`` and ``b``. Returns ``node`` and ``root``;
    nodes that are the smallest of their component, and nodes without edges, are
    not listed. Nulls and loops are ignored.

    Alternating star contraction: every round links each node's larger
    neighbours, then its smaller ones, to the smallest node it knows. A node's
    minimum is aggregated before the shuffle and joined back, so that a hub with
    many edges is never gathered in one place. Each round is written to the
    shared checkpoint folder.
    """
    stars = materialise(_pointing_down(edges.select("a", "b")), "components")
    state = _signature(stars)
    while True:
        stars = materialise(_small_star(_large_star(stars)), "components")
        before, state = state, _signature(stars)
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _pointing_down(edges: DataFrame) -> DataFrame:
    return (edges.filter("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = _pointing_down(edges)
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _pointing_down(moved.union(least.select("a", F.col("m").alias("b"))))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def local_roots(n: int, left: np.ndarray, right: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
    """Smallest reachable position for each of ``n`` positions linked pairwise.

    Pass the ``roots`` of an earlier call to add more links to them.
    """
    roots = np.arange(n) if roots is None else roots
    while len(left):
        low, high = np.minimum(roots[left], roots[right]), np.maximum(roots[left], roots[right])
        apart = low != high
        if not apart.any():
            break
        left, right = left[apart], right[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
