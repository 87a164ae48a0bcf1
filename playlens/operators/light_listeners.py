"""Songs for users with too few frequent plays to be part of the recommender.

Each song that a user played gives points to the songs most played together with it.
Where that finds fewer songs than asked for, the most played songs that are new to the
user fill the list.  Those are found by counting, not by pairing users with songs: if
the songs are numbered by popularity, the ones a user can't get any more say how far
down the list each free place lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.operators.ordering import preceding_sums
from playlens.session import scratch_root


def popular_fill(taken: DataFrame, wanted: DataFrame, places: DataFrame) -> DataFrame:
    """The most popular songs that each user has not taken: user_id and song_id.

    `taken` has each pair of user_id and song_id once, `wanted` the number of songs (1 or
    more) for each user, and `places` numbers all songs from 0 by popularity.
    """
    own = Window.partitionBy("user_id").orderBy("place")
    # `nth` is the number of songs still free before a taken one.
    taken_after = taken.join(wanted, "user_id", "left_semi").join(places, "song_id").select(
        "user_id", (F.col("place") - F.row_number().over(own) + 1).alias("nth")
    ).groupBy("user_id", "nth").agg(F.count("*").alias("taken"))
    slots = wanted.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("wanted") - 1)).alias("nth"))
    so_far = Window.partitionBy("user_id").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passed = F.sum(F.coalesce("taken", F.lit(0))).over(so_far)
    found = slots.join(taken_after, ["user_id", "nth"], "left").select("user_id", (F.col("nth") + passed).alias("place"))
    return found.join(places, "place").select("user_id", "song_id")


def songs_from_companions(plays: DataFrame, users: DataFrame, companions: DataFrame, k: int = 10) -> DataFrame:
    """The k songs with the most points for each user: user_id, rank, song_id and points.

    `plays` has user_id, song_id and play_count, `users` each user_id once, and `companions`
    the first songs played together with each song_id (rank and similar_song_id).  The song
    at rank r of a list gets k + 1 - r points from the song that has the list.  Ties go to
    the more played song, then to the smaller song ID.  Songs that the user played are left out.
    """
    scratch_root(plays.sparkSession)
    summed = plays.groupBy("user_id", "song_id").agg(F.sum("play_count").alias("plays")).checkpoint()
    popularity = summed.groupBy("song_id").agg((-F.sum("plays")).alias("fewest")).withColumn("one", F.lit(1).cast("long"))
    places = preceding_sums(popularity, ["fewest", "song_id"], ["one"]).select("song_id", F.col("before_one").alias("place")).checkpoint()
    own = summed.select("user_id", "song_id").join(users, "user_id", "left_semi")
    scored = own.join(companions.select("song_id", "rank", "similar_song_id"), "song_id").groupBy(
        "user_id", F.col("similar_song_id").alias("song_id")
    ).agg(F.sum(k + 1 - F.col("rank")).alias("points")).join(own, ["user_id", "song_id"], "left_anti").checkpoint()

    found = scored.groupBy("user_id").agg(F.count("*").alias("found"))
    wanted = users.join(found, "user_id", "left").select(
        "user_id", (k - F.coalesce("found", F.lit(0))).cast("long").alias("wanted")
    ).where("wanted > 0")
    fill = popular_fill(own.union(scored.select("user_id", "song_id")), wanted, places)
    listed = scored.union(fill.withColumn("points", F.lit(0).cast("long"))).join(places, "song_id")
    order = Window.partitionBy("user_id").orderBy(F.desc("points"), "place")
    return listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "user_id", "rank", "song_id", "points"
    )
