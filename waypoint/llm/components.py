"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from waypoint.session import shared_dir


def _towards_smaller(links: DataFrame) -> DataFrame:
    """Every node links to the smallest id it sees among itself and its smaller neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
            .select("link.*").where("a > b").distinct())


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours over to the smallest id among itself and them all."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("a"), F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest id reachable from it, for every node that has a link.

    `links` has integer columns a and b in any order; nulls and self-links are ignored. Alternates
    two star operations until every node links straight to its smallest id; the number of passes
    grows with the logarithm of the longest path. Each pass is checkpointed in the shared folder.
    """
    shared_dir(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("two"))
             .where("two").select("a", "b").distinct().checkpoint())
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20, 0)"))).first()
        if seen == state or not seen[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state, links = seen, _towards_smaller(_larger_to_smallest(links)).checkpoint()
