"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.layers import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in the columns ``a`` and ``b`` of ``links``.

    Alternating stars: links are turned again and again to the smallest
    neighbour, first from larger nodes, then from smaller ones, until every
    component is a star around its smallest node. This takes a number of
    rounds that grows with the logarithm of the longest chain; each round is a
    grouping and a join, and only its number of links reaches the driver.
    """
    pairs = staged(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "components")
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = staged(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "components")
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
