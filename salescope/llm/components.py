"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a, b); root is its component's smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its smallest one, then its smaller neighbours too. The number of edges never grows, and
    rounds grow with the logarithm of the longest path. Each round is checkpointed.
    """
    pairs = checkpoint(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a != b").distinct())
    state = _state(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        pairs = checkpoint(smaller.distinct())
        before, state = state, _state(pairs)
        if state == before:
            break
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _state(pairs: DataFrame) -> tuple:
    """Count and checksum of the edges: equal for two rounds once the graph is all stars."""
    mixed = F.xxhash64("a", "b")
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(mixed.cast("decimal(38,0)"))).first())
