"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.rows import stored


def _towards_least(links: DataFrame, of: str, to: str) -> DataFrame:
    """Links of each ``of`` to the least ``to`` it has."""
    return links.groupBy(F.col(of).alias("hub")).agg(F.min(to).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of the links (a, b), both long.

    ``component`` is the least node that can be reached. In turns, every node
    hangs its greater neighbours, then its smaller ones, on the least of them,
    until the links form stars. A round shuffles no more rows than there are
    links and is written to the shared folder, so a lost executor costs one round.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = _towards_least(both, "a", "b").withColumn("least", F.least("hub", "least"))
        large = both.where("b > a").join(hubs, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        hubs = _towards_least(large, "a", "b")
        hung = large.join(hubs, F.col("a") == F.col("hub"))
        small = (hung.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
                 .unionByName(hubs.select(F.col("hub").alias("a"), F.col("least").alias("b"))).distinct())
        after = stored(small, "links")
        if after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty():
            break
        links = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
