"""Connected components of a link table, by large-star and small-star rounds.

A round points every node at the smallest node that it knows of.  The rounds end
when each component is a star around its smallest node, after a number of rounds
that grows with the logarithm of the longest chain.  Links stay in stored tables:
neither links nor components are gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.frames import hot_join, stored


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: `node`, `component`.

    `links` has the columns a and b.  Links from a node to itself and links with
    a null end are ignored.  Smallest nodes appear too, with themselves.
    """
    stars = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    before = _checksum(stars)
    while before[0]:
        # Large star: the larger neighbours of a node go to its smallest neighbour.
        lowest = stored(
            stars.select(F.col("high").alias("node"), "low")
            .union(stars.select(F.col("low").alias("node"), "low"))
            .groupBy("node").agg(F.min("low").alias("lowest")),
            "lowest",
        )
        large = hot_join(stars.withColumnRenamed("low", "node"), lowest, "node", spread_by="high")
        stars = stored(large.select("high", F.col("lowest").alias("low")).distinct(), "large-stars")
        # Small star: the smaller neighbours of a node, and the node, go to the smallest of them.
        least = stars.groupBy("high").agg(F.min("low").alias("lowest"))
        small = stars.join(least, "high")
        stars = stored(
            small.select("high", F.col("lowest").alias("low"))
            .union(small.select(F.col("low").alias("high"), F.col("lowest").alias("low")))
            .where("high <> low").distinct(),
            "small-stars",
        )
        after = _checksum(stars)
        if after == before:
            break
        before = after
    members = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.union(stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
