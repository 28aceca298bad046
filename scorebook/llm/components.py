"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has two comparable columns; the result has ``node`` and
    ``root``, without nodes that have no link to another. Each round points
    every node and its larger neighbours at the smallest neighbour, then does
    the same among the smaller ones, until only stars are left. The number of
    rounds grows with the logarithm of the graph, nothing is collected, and a
    node of many links is one minimum and one join row for each link.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b))
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("x"),
                                              "a", "m")
        links = (small.select(F.explode(F.array_distinct(F.array("x", "a"))).alias("a"), F.col("m").alias("b"))
                 .distinct().checkpoint())
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
