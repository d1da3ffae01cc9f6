"""Connected components of a links table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrev.llm.saved import cut


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Links ``a, b`` with ``low``, the lowest of ``a`` and everything linked from it."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(lowest, "a")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``).

    A component is named by its lowest node.  Each round links the higher
    neighbours of a node to its lowest neighbour, then the lower ones, until all
    nodes hang on their component's lowest; chains shrink by a constant factor
    a round.  No node's neighbours are gathered in one place.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = cut(stars)
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _lowest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _lowest_neighbour(cut(large))
        small = small.select("b", "low").unionByName(small.select(F.col("a").alias("b"), "low")).where("b <> low")
        stars = cut(small.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        now = stars.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    named = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return named.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
