"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreport.llm.batches import by_shuffle, stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point every node's neighbours at the smallest node among them.

    The large step looks at both ends of each link and moves the larger
    neighbours; the small step looks at the larger end only.
    """
    if large:
        ends = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = ends.join(by_shuffle(least), "a")
    if large:
        return moved.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    out = moved.filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.union(least.select("a", F.col("m").alias("b"))).filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; component is the group's smallest node.

    Hubs are reduced by aggregation, so a node with very many links is never
    gathered in one place.  Each round is written to shared storage; the
    number of rounds grows with the logarithm of the longest chain.
    """
    current, state = links.filter("a != b"), None
    while True:
        current = stored(_star(_star(current, large=True), large=False), "links")
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    # Every remaining link points at the smallest node of its component.
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
