"""Connected components of a link table, with DataFrame joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.session import cut_lineage


def _smallest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself; partial sums keep busy nodes cheap."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of the links (a, b) to the smallest node it is connected to.

    Alternates two steps until nothing changes: hang larger neighbours on a
    node's smallest neighbour, then do the same for the smaller ones. Every
    component ends as a star around its smallest node, after a number of
    steps that grows with the logarithm of its size. Returns (node, component)
    for the nodes that have a link; a link from a node to itself has no effect.
    """

    def both_ways(df: DataFrame) -> DataFrame:
        return df.select("a", "b").union(df.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    stars = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    last, now = None, state(stars)
    while now != last:
        near = both_ways(stars)
        large = near.join(_smallest(near), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), "m"), F.struct("a", "m"))).alias("x")
        )
        stars = cut_lineage(small.select("x.a", F.col("x.m").alias("b")).where("a <> b").distinct())
        last, now = now, state(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
