"""Evaluation jobs on stand-in scores.

The stand-ins are fixed expressions of the labelled features (the score is
a1, the prediction a1 > 0.17), so every metric has an exact reference; the
model jobs apply the same operators to real model outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import labels, metrics
from playlens.plans.common import COUNT_SQL, LABELLED_SQL, SONG_CUT_SQL, unit_hash_sql
from playlens.plans.recommendation import ratings_with_split
from playlens.sources.tables import Tables

SCORE_THRESHOLD = 0.17


def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled tracks with a non-null a1 as the score and a1 > 0.17 as the prediction."""
    t = Tables(spark, data_dir)
    scored = labels.labelled_tracks(t.moments, t.genres).where(F.col("a1").isNotNull())
    return scored.select(
        "track_id", "label", F.col("a1").alias("score"),
        (F.col("a1") > F.lit(SCORE_THRESHOLD)).cast("int").alias("prediction"),
    )


_SCORED_SQL = f"""
SELECT track_id, label, a1 AS score, CAST(a1 > 0.17 AS INTEGER) AS prediction FROM ({LABELLED_SQL}) WHERE a1 IS NOT NULL
"""


def auroc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUROC of the stand-in score against the Electronic label."""
    return metrics.auroc(stand_in_scores(spark, data_dir))


AUROC_EXACT_SQL = f"""
WITH g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
           FROM ({_SCORED_SQL}) GROUP BY score),
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(pos * (below + neg / 2.0)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auroc
FROM r
"""


def auroc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUROC of the stand-in score over at most 1000 quantile bins."""
    return metrics.auroc_binned(stand_in_scores(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, tp, fp and fn of the stand-in predictions."""
    return metrics.confusion_counts(stand_in_scores(spark, data_dir))


CONFUSION_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
FROM ({_SCORED_SQL})
"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and accuracy of the stand-in predictions."""
    return metrics.binary_metrics(stand_in_scores(spark, data_dir))


BINARY_METRICS_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL})
SELECT CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn) / (tp + tn + fp + fn) END AS accuracy
FROM c
"""


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-weighted precision and recall of the stand-in predictions."""
    return metrics.weighted_metrics(stand_in_scores(spark, data_dir))


_CLASS_TABLE_SQL = """
WITH pairs AS (SELECT y, p, count(*) AS n FROM scored GROUP BY y, p),
truth AS (SELECT y AS c, sum(n) AS n, coalesce(sum(n) FILTER (WHERE y = p), 0) AS correct FROM pairs GROUP BY y),
pred AS (SELECT p AS c, sum(n) AS predicted FROM pairs GROUP BY p)
SELECT coalesce(truth.c, pred.c) AS c, coalesce(truth.n, 0) AS n, coalesce(truth.correct, 0) AS correct,
       coalesce(pred.predicted, 0) AS predicted
FROM truth FULL JOIN pred ON truth.c = pred.c
"""
WEIGHTED_METRICS_SQL = f"""
WITH scored AS (SELECT label AS y, prediction AS p FROM ({_SCORED_SQL})),
t AS ({_CLASS_TABLE_SQL})
SELECT sum(correct) / sum(n) AS accuracy,
       sum(n * coalesce(correct / nullif(predicted, 0), 0)) / sum(n) AS weighted_precision,
       sum(correct) / sum(n) AS weighted_recall
FROM t
"""


def per_class_stand_in(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Genre-indexed rows with the stand-in multiclass prediction, and the classes."""
    t = Tables(spark, data_dir)
    rows = labels.labelled_tracks(t.moments, t.genres).where(F.col("genre").isNotNull() & F.col("a2").isNotNull())
    indexed = labels.class_index(rows, "genre", "class")
    classes = indexed.select("class", "genre").distinct()
    scored = indexed.select(
        "class", F.when(F.col("a2") < F.lit(10), F.lit(0)).otherwise(F.col("class")).alias("prediction")
    )
    return scored, classes


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, precision and recall per genre of the stand-in multiclass predictions."""
    scored, classes = per_class_stand_in(spark, data_dir)
    return metrics.per_class_metrics(scored, classes, label="class")


PER_CLASS_METRICS_SQL = f"""
WITH rows AS (SELECT * FROM ({LABELLED_SQL}) WHERE genre IS NOT NULL AND a2 IS NOT NULL),
idx AS (SELECT genre, CAST(row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS INTEGER) AS class FROM rows GROUP BY genre),
scored AS (SELECT i.class AS y, CASE WHEN r.a2 < 10 THEN 0 ELSE i.class END AS p FROM rows r JOIN idx i ON r.genre = i.genre),
t AS ({_CLASS_TABLE_SQL})
SELECT idx.class, idx.genre, CAST(coalesce(t.n, 0) AS BIGINT) AS support, CAST(coalesce(t.predicted, 0) AS BIGINT) AS predicted,
       t.correct / nullif(t.predicted, 0) AS precision, t.correct / nullif(t.n, 0) AS recall
FROM idx LEFT JOIN t ON idx.class = t.c
"""


def rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of a per-user mean predictor on held-out ratings, with unscorable rows counted."""
    ratings = ratings_with_split(spark, data_dir)
    train = ratings.where(F.col("split") == "train")
    test = ratings.where(F.col("split") == "test")
    means = train.groupBy("user_id").agg(F.avg("play_count").alias("prediction"))
    # Equal ratings of a user are counted first, so a busy account brings few rows to the join.
    counted = test.groupBy("user_id", "play_count").agg(F.count(F.lit(1)).alias("ratings"))
    return metrics.rating_error(counted.join(means, "user_id", "left"), rows="ratings")


RATING_ERROR_SQL = f"""
WITH v AS (SELECT user_id, song_id, {COUNT_SQL} AS play_count FROM listen_triplets),
r AS (SELECT user_id, play_count,
             CASE WHEN {unit_hash_sql('12345', "user_id || ':' || song_id")} < 0.8 THEN 'train' ELSE 'test' END AS split
      FROM v WHERE play_count > 8 AND song_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM sid_mismatches m WHERE {SONG_CUT_SQL} = v.song_id)),
means AS (SELECT user_id, avg(play_count) AS prediction FROM r WHERE split = 'train' GROUP BY user_id),
t AS (SELECT r.play_count, means.prediction FROM r LEFT JOIN means ON r.user_id = means.user_id WHERE r.split = 'test')
SELECT count(*) AS test_rows, count(prediction) AS scored_rows, count(*) - count(prediction) AS dropped_rows,
       sqrt(avg((prediction - play_count) * (prediction - play_count))) AS rmse
FROM t
"""
