"""Collaborative filtering of play counts with Spark ML's ALS.

ALS needs integer user and item IDs.  Hashing IDs to 32 bits would collide at
a million users, and StringIndexer gathers every distinct ID on the driver,
so the IDs are numbered densely with `dense_index` and the ID maps are kept as
DataFrames beside the model.  Test ratings of users or songs the model never
saw cannot be scored; they are counted rather than silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.hashing import unit_hash
from playlens.operators.cleaning import plays_above, remove_mismatches
from playlens.operators.ordering import dense_index, preceding_sums
from playlens.operators.products import greatest_products
from playlens.session import scratch_root


def frequent_ratings(triplets: DataFrame, mismatch_lines: DataFrame, threshold: int = 8) -> DataFrame:
    """Ratings: reports with a valid count above `threshold` of matched, non-null songs."""
    plays = plays_above(triplets, threshold).where(F.col("song_id").isNotNull())
    return remove_mismatches(plays, mismatch_lines).select("user_id", "song_id", "play_count")


def rating_key() -> F.Column:
    return F.concat_ws(":", F.col("user_id"), F.col("song_id"))


def with_rating_split(ratings: DataFrame, seed: str = "12345", train_share: float = 0.8) -> DataFrame:
    """Add split = 'train' when u(seed, user_id:song_id) < train_share, else 'test'."""
    u = unit_hash(seed, rating_key())
    return ratings.withColumn("split", F.when(u < F.lit(train_share), F.lit("train")).otherwise(F.lit("test")))


@dataclass
class Recommender:
    """A fitted ALS model with the ID maps that translate its integer IDs."""

    model: ALSModel
    users: DataFrame  # user_id, user_index
    songs: DataFrame  # song_id, song_index

    def encode(self, ratings: DataFrame) -> DataFrame:
        return ratings.join(self.users, "user_id", "left").join(self.songs, "song_id", "left")

    def factors(self) -> DataFrame:
        """kind ('user' or 'song'), id, factors array<double>."""
        as_double = F.transform("features", lambda x: x.cast("double"))
        users = self.model.userFactors.join(self.users, F.col("id") == F.col("user_index")).select(
            F.lit("user").alias("kind"), F.col("user_id").alias("id"), as_double.alias("factors")
        )
        songs = self.model.itemFactors.join(self.songs, F.col("id") == F.col("song_index")).select(
            F.lit("song").alias("kind"), F.col("song_id").alias("id"), as_double.alias("factors")
        )
        return users.unionByName(songs)

    def recommend(self, k: int = 10) -> DataFrame:
        """Top-k songs of every trained user: user_id, rank, song_id, score."""
        return self._listed(self.model.userFactors.withColumn("wanted", F.lit(k))).select(
            "user_id", F.col("position").alias("rank"), "song_id", F.col("product").alias("score")
        )

    def _listed(self, users: DataFrame) -> DataFrame:
        """The first `wanted` songs of users, given their factors: user_id, position, song_id, product."""
        found = greatest_products(users, self.model.itemFactors)
        return found.join(self.users, F.col("id") == F.col("user_index")).join(self.songs, F.col("item") == F.col("song_index"))

    def recommend_new(self, rated: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
        """The first k songs of each given user that they have not rated: user_id, rank, song_id.

        `rated` has each pair of user_id and song_id once.  A user with r rated songs needs a
        list of k + r songs at most.
        """
        sizes = rated.join(users.select("user_id"), "user_id", "left_semi").groupBy("user_id").agg((F.count("*") + k).alias("wanted"))
        sizes = sizes.join(self.users, "user_id").select(F.col("user_index").alias("id"), "wanted")
        named = self._listed(self.model.userFactors.join(sizes, "id")).join(rated, ["user_id", "song_id"], "left_anti")
        order = Window.partitionBy("user_id").orderBy("position")
        return named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "song_id")

    def score(self, ratings: DataFrame) -> DataFrame:
        """Ratings with `prediction`, null when the user or song is unknown."""
        # The model takes no null index; an index that it never saw scores as NaN.
        known = self.encode(ratings).fillna(-1, ["user_index", "song_index"])
        return self.model.transform(known).withColumn(
            "prediction", F.when(~F.isnan("prediction"), F.col("prediction").cast("double"))
        )


def fit_recommender(
    train: DataFrame,
    rank: int = 10,
    max_iter: int = 5,
    reg: float = 0.01,
    implicit: bool = False,
    seed: int = 12345,
    blocks: int | None = None,
) -> Recommender:
    """Fit explicit-feedback ALS (or implicit) on user_id, song_id, play_count.

    `blocks` sets the user and item block counts, which bound ALS's
    parallelism; by default it follows the cluster's default parallelism
    rather than ALS's fixed 10.
    """
    # The ratings are read, parsed and filtered once for both ID maps and the fit.
    # The ID maps are used by the fit, recommendations, factors and scoring;
    # checkpointing them (to spark.checkpoint.dir) computes each map once and
    # keeps its lineage short.
    scratch_root(train.sparkSession)
    train = train.select("user_id", "song_id", "play_count").checkpoint()
    users = dense_index(train, "user_id", "user_index").withColumn("user_index", F.col("user_index").cast("int")).checkpoint()
    songs = dense_index(train, "song_id", "song_index").withColumn("song_index", F.col("song_index").cast("int")).checkpoint()
    encoded = train.join(users, "user_id").join(songs, "song_id").select(
        "user_index", "song_index", F.col("play_count").cast("float").alias("rating")
    )
    n_blocks = blocks or max(1, train.sparkSession.sparkContext.defaultParallelism)
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        implicitPrefs=implicit,
        userCol="user_index",
        itemCol="song_index",
        ratingCol="rating",
        coldStartStrategy="nan",
        seed=seed,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
    )
    return Recommender(als.fit(encoded), users, songs)


def popular_hits(rated: DataFrame, tests: DataFrame, k: int = 10) -> DataFrame:
    """Test songs among the k most popular songs that their user has not rated: user_id, song_id.

    Both tables have each pair of user_id and song_id once.  No list is made: a song stands
    in a user's list if fewer than k more popular songs are left after those they rated.
    """
    popularity = rated.groupBy("song_id").agg((-F.count("*")).alias("fewest")).withColumn("one", F.lit(1).cast("long"))
    places = preceding_sums(popularity, ["fewest", "song_id"], ["one"]).select("song_id", F.col("before_one").alias("place"))
    new = tests.join(rated, ["user_id", "song_id"], "left_anti").withColumn("seen", F.lit(0))
    seen = rated.join(tests.select("user_id").distinct(), "user_id", "left_semi").withColumn("seen", F.lit(1))
    earlier = Window.partitionBy("user_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = new.unionByName(seen).join(places, "song_id").withColumn("left", F.col("place") - F.sum("seen").over(earlier))
    return placed.where((F.col("seen") == 0) & (F.col("left") < k)).select("user_id", "song_id")


def hit_quality(method: str, hits: DataFrame, tests: DataFrame, k: int = 10) -> DataFrame:
    """Precision and recall of listed songs that users have a test rating for, in one row."""
    per_user = tests.join(hits.withColumn("hit", F.lit(1)), ["user_id", "song_id"], "left").groupBy("user_id").agg(
        F.count("hit").alias("hits"), F.count("*").alias("songs")
    )
    return per_user.agg(
        F.count("*").alias("users"), F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"),
        (F.sum("hits") / (k * F.count("*"))).alias("precision"), F.avg(F.col("hits") / F.col("songs")).alias("recall"),
    ).select(F.lit(method).alias("method"), "*")
