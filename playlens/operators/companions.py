"""Songs with common listeners: a set-similarity join that no broad listener can clog.

Every listener of m songs adds one to about m * m / 2 pairs of songs.  Three things keep
that in bounds:

* The songs of a listener are dealt to blocks, and pairs of blocks are joined apart, so the
  pairs of a broad listener are spread over many tasks.
* Pairs are counted inside each task before they are shuffled.
* The broadest listener of all forms no pairs.  Alone they can't give two songs a second
  common listener, so they are only added to pairs that others have formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.session import scratch_root

BLOCK_SONGS = 256


def common_listeners(listeners: DataFrame) -> DataFrame:
    """Pairs of songs with two common listeners at least: `a`, `b` (a < b) and `common`.

    `listeners` has each pair of user_id and song_id once.
    """
    breadth = listeners.groupBy("user_id").agg(F.count("*").alias("songs"))
    broadest = breadth.orderBy(F.desc("songs"), "user_id").first()
    if broadest is None:
        return listeners.select(F.col("song_id").alias("a"), F.col("song_id").alias("b"), F.lit(0).cast("long").alias("common"))
    by_broadest = listeners.where(F.col("user_id") == broadest["user_id"]).select("song_id")

    blocks = F.ceil(F.col("songs") / BLOCK_SONGS).cast("int")
    dealt = listeners.where(F.col("user_id") != broadest["user_id"]).join(breadth.where("songs > 1"), "user_id").withColumn(
        "own", F.pmod(F.xxhash64("song_id"), blocks).cast("int")
    )
    # Block i meets each block j >= i once.
    one = dealt.select("user_id", F.col("song_id").alias("one"), F.col("own").alias("i"), F.explode(F.sequence("own", blocks - 1)).alias("j"))
    other = dealt.select("user_id", F.col("song_id").alias("other"), F.explode(F.sequence(F.lit(0), "own")).alias("i"), F.col("own").alias("j"))
    met = one.join(other, ["user_id", "i", "j"]).where("i < j or one < other")
    counted = met.groupBy(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).agg(F.count("*").alias("counted"))
    with_broadest = counted.join(
        by_broadest.select(F.col("song_id").alias("a"), F.lit(1).alias("has_a")), "a", "left"
    ).join(by_broadest.select(F.col("song_id").alias("b"), F.lit(1).alias("has_b")), "b", "left")
    common = F.col("counted") + F.when(F.col("has_a").isNotNull() & F.col("has_b").isNotNull(), 1).otherwise(0)
    return with_broadest.select("a", "b", common.alias("common")).where("common >= 2")


def played_together(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k songs that share most listeners with each song, by Jaccard similarity.

    Returns song_id, rank, similar_song_id, common and similarity.  Ties go to the larger
    number of common listeners, then to the smaller song ID.  Repeated ratings count once.
    """
    scratch_root(ratings.sparkSession)
    listeners = ratings.select("user_id", "song_id").distinct().checkpoint()
    audience = listeners.groupBy("song_id").agg(F.count("*").alias("listeners"))
    pairs = common_listeners(listeners).join(
        audience.select(F.col("song_id").alias("a"), F.col("listeners").alias("of_a")), "a"
    ).join(audience.select(F.col("song_id").alias("b"), F.col("listeners").alias("of_b")), "b")
    similarity = F.col("common") / (F.col("of_a") + F.col("of_b") - F.col("common"))
    both = F.explode(F.array(
        F.struct(F.col("a").alias("song_id"), F.col("b").alias("similar_song_id")),
        F.struct(F.col("b").alias("song_id"), F.col("a").alias("similar_song_id")),
    ))
    directed = pairs.select(both.alias("pair"), "common", similarity.alias("similarity")).select("pair.*", "common", "similarity")
    order = Window.partitionBy("song_id").orderBy(F.desc("similarity"), F.desc("common"), "similar_song_id")
    return directed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "song_id", "rank", "similar_song_id", "common", "similarity"
    )
