"""Connected components of a graph given as links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(pairs: DataFrame, strict: bool) -> DataFrame:
    """Link the neighbours in ``pairs`` (node, other) to the smallest node around ``node``.

    ``strict`` moves only neighbours larger than the node (they have it as a
    smaller neighbour); otherwise the node itself moves too.
    """
    least = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = pairs.join(least, "node")
    if strict:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return moved.where("a != b").distinct()


def connected(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node but the roots.

    Links (``a``, ``b``) turn into stars by linking every node's neighbours to the
    smallest of them, first the larger neighbours, then the smaller ones, until
    nothing changes. The number of links never grows, no list of neighbours is
    gathered, and rounds grow with the logarithm of a component's size. ``store``
    writes each round to shared storage and reads it back. Nodes may be of any type with an order.
    """

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges, before = links.where("a != b").select("a", "b"), None
    now = state(edges)
    while now[0] and now != before:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        large = _to_smallest(both, strict=True)
        down = large.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        edges = store(_to_smallest(down, strict=False))
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
