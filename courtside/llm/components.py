"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.frames import stored


def _to_least(links: DataFrame, keep_larger_only: bool) -> DataFrame:
    """Connect each node's neighbours to the least of them and itself.

    The least neighbour is aggregated before the shuffle and joined back, so a
    node that a third of all links share is no bottleneck.
    """
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = links.join(least, "a")
    if keep_larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a`` and ``b``);
    a component is named by its smallest id.

    Large-star and small-star steps take turns until every node links to the
    smallest of its component; their number grows with the logarithm of the
    longest path. Each turn is stored, so a lost executor does not set the
    search back. Null ids and links of a node to itself are ignored.
    """
    def narrowed(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first())

    edges = stored(narrowed(links), "links")
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = narrowed(_to_least(both, keep_larger_only=True))
        edges = stored(narrowed(_to_least(large, keep_larger_only=False)), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
