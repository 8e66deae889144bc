"""Connected components of large graphs by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.staging import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node gets the node's smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return (both.filter(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours get the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (the component's smallest node) for every node with a link.

    ``links`` has two columns of comparable ids, in either direction; self
    links and repeats do no harm. Each step only groups by minimum and joins,
    so a node with very many links is no bottleneck, and the number of steps
    grows with the logarithm of the longest path. Each step's links are kept
    in the shared folder.
    """
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct()
    now, last = staged(now, "links"), None
    while True:
        # Alternating stars end when neither changes a link; a checksum tells.
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        last = state
        now = staged(_small_star(_large_star(now)), "links")
