"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them: the larger neighbours, or the smaller ones and the node."""
    both = edges if not larger_only else edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
    moved = both.join(least, "a")
    if larger_only:
        return moved.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()
    return moved.select(F.col("b").alias("a"), F.col("_m").alias("b")).union(least.select("a", F.col("_m").alias("b"))).filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a`` and ``b``, numbers or text) that isn't the smallest of its component.

    Alternates between two kinds of star until nothing changes; the number of
    passes grows with the logarithm of the size, not with the length of chains.
    Loops and repeated links don't matter.
    """
    edges = reliable_checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    state = None
    while True:
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new
        edges = reliable_checkpoint(_stars(_stars(edges, True), False))
