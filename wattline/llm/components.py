"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.session import settle


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    return (both.join(least, "high").where("low > high")
            .select(F.col("low").alias("high"), F.least("least", "high").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    others = (links.join(least, "high").where("low > least")
              .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return others.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """One row per linked node other than its component's smallest: ``node``, ``component``.

    ``links`` holds integer pairs in its first two columns, in either direction; a null end or a
    link of a node to itself is ignored. Every pass writes the links it leaves below the shared
    folder, so neither lineage nor the driver grows with them. Passes grow with the logarithm of
    the longest chain.
    """
    a, b = (F.col(c).cast("bigint") for c in links.columns[:2])
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), (a != b).alias("real"))
    links = settle(links.where("real").select("high", "low").distinct(), "links")
    state = None
    while True:
        seen = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if seen == state or seen[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = seen
        links = settle(_small_star(_large_star(links)), "links")
