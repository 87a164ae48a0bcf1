"""Recommendation jobs: rating split, ALS factors, held-out error, top-10 songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import metrics, recommendation
from playlens.plans.common import COUNT_SQL, SONG_CUT_SQL, unit_hash_sql
from playlens.session import scratch_root
from playlens.sources.tables import Tables

RATING_SEED = "12345"
TRAIN_SHARE = 0.8


def ratings_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent, matched ratings with split 'train' (80%) or 'test' by pair hash."""
    t = Tables(spark, data_dir)
    ratings = recommendation.frequent_ratings(t.triplets, t.mismatches)
    return recommendation.with_rating_split(ratings, RATING_SEED, TRAIN_SHARE)


def als_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating once, marked 'train' or 'test'."""
    return ratings_with_split(spark, data_dir)


ALS_HOLDOUT_SPLIT_SQL = f"""
WITH v AS (SELECT user_id, song_id, {COUNT_SQL} AS play_count FROM listen_triplets)
SELECT user_id, song_id, play_count,
       CASE WHEN {unit_hash_sql('12345', "user_id || ':' || song_id")} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM v WHERE play_count > 8 AND song_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sid_mismatches m WHERE {SONG_CUT_SQL} = v.song_id)
"""


def fitted(spark: SparkSession, data_dir: str) -> tuple[recommendation.Recommender, DataFrame]:
    """The recommender fitted on the training ratings, and the test ratings."""
    ratings = ratings_with_split(spark, data_dir)
    train = ratings.where(F.col("split") == "train").drop("split")
    test = ratings.where(F.col("split") == "test").drop("split")
    return recommendation.fit_recommender(train), test


def song_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten recommended songs for every user in the training ratings."""
    model, _ = fitted(spark, data_dir)
    return model.recommend(k)


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent factors of every training user and song."""
    model, _ = fitted(spark, data_dir)
    return model.factors()


def als_rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of ALS predictions on test ratings, counting those it cannot score."""
    model, test = fitted(spark, data_dir)
    return metrics.rating_error(model.score(test))


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the top ten of the model, and of a most-popular list, hold songs the user played."""
    scratch_root(spark)
    pairs = ratings_with_split(spark, data_dir).select("user_id", "song_id", "split").distinct().checkpoint()
    rated = pairs.where("split = 'train'").drop("split")
    tests = pairs.where("split = 'test'").drop("split").join(rated.select("user_id").distinct(), "user_id", "left_semi").checkpoint()
    users = tests.select("user_id").distinct()
    listed = None
    if users.first() is not None:
        listed = fitted(spark, data_dir)[0].recommend_new(rated, users).select("user_id", "song_id")
    return recommendation.hit_quality("model", tests.limit(0) if listed is None else listed, tests).union(
        recommendation.hit_quality("popular", recommendation.popular_hits(rated, tests), tests)
    )


# The row of the most-popular list; the other one depends on the fitted model.
POPULAR_HITS_SQL = f"""
WITH s AS (SELECT DISTINCT user_id, song_id, split FROM ({ALS_HOLDOUT_SPLIT_SQL})),
r AS (SELECT user_id, song_id FROM s WHERE split = 'train'),
t AS (SELECT user_id, song_id FROM s WHERE split = 'test' AND user_id IN (SELECT user_id FROM r)),
p AS (SELECT song_id, count(*) AS users FROM r GROUP BY 1),
c AS (SELECT u.user_id, p.song_id, row_number() OVER (PARTITION BY u.user_id ORDER BY users DESC, p.song_id) AS rank
      FROM (SELECT DISTINCT user_id FROM t) u CROSS JOIN p ANTI JOIN r ON r.user_id = u.user_id AND r.song_id = p.song_id),
h AS (SELECT t.user_id, count(c.song_id) AS hits, count(*) AS songs
      FROM t LEFT JOIN c ON c.user_id = t.user_id AND c.song_id = t.song_id AND rank <= 10 GROUP BY 1)
SELECT 'popular' AS method, count(*) AS users, CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits,
       sum(hits) / (10 * count(*)) AS precision, avg(hits / songs) AS recall FROM h
"""
