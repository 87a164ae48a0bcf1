"""Metrics against brute force and Spark ML's evaluators."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator, RegressionEvaluator

from playlens.operators import metrics
from playlens.plans import evaluation


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auroc_matches_brute_force_with_ties(spark):
    rng = random.Random(3)
    pairs = [(float(rng.randint(0, 30)), int(rng.random() < 0.3)) for _ in range(400)]
    df = spark.createDataFrame(pairs, "score double, label int").repartition(4)
    row = metrics.auroc(df).first()
    assert row.positives == sum(y for _, y in pairs)
    assert math.isclose(row.auroc, brute_auc(pairs), rel_tol=1e-12)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    assert math.isclose(row.auroc, evaluator.evaluate(df.selectExpr("score", "cast(label as double) label")), rel_tol=1e-9)


def test_auroc_all_tied_and_one_class(spark):
    tied = spark.createDataFrame([(1.0, 1), (1.0, 0), (1.0, 0)], "score double, label int")
    assert metrics.auroc(tied).first().auroc == 0.5
    one = spark.createDataFrame([(1.0, 1), (2.0, 1)], "score double, label int")
    assert metrics.auroc(one).first().auroc is None


def test_binned_auroc_is_close_to_exact(spark, sf001):
    scored = evaluation.stand_in_scores(spark, sf001)
    exact = metrics.auroc(scored).first().auroc
    binned = metrics.auroc_binned(scored).first().auroc
    assert abs(exact - binned) <= 0.01


def test_no_positive_predictions(spark):
    df = spark.createDataFrame([(0, 0)] * 9 + [(1, 0)], "label int, prediction int")
    c = metrics.confusion_counts(df).first()
    assert (c.tn, c.tp, c.fp, c.fn) == (9, 0, 0, 1)
    b = metrics.binary_metrics(df).first()
    assert (b.precision, b.recall, b.accuracy) == (None, 0.0, 0.9)
    w = metrics.weighted_metrics(df).first()
    assert math.isclose(w.weighted_precision, 0.81) and math.isclose(w.accuracy, 0.9)


def test_weighted_metrics_match_spark_evaluator(spark):
    rng = random.Random(5)
    rows = [(float(rng.randint(0, 3)), float(rng.randint(0, 4))) for _ in range(300)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = metrics.weighted_metrics(df).first()
    for name, value in (("accuracy", ours.accuracy), ("weightedPrecision", ours.weighted_precision),
                        ("weightedRecall", ours.weighted_recall)):
        assert math.isclose(value, MulticlassClassificationEvaluator(metricName=name).evaluate(df), rel_tol=1e-9)


def test_rating_error_matches_regression_evaluator(spark):
    rows = [(3.0, 2.5), (10.0, 12.0), (4.0, None), (9.0, 9.0)]
    df = spark.createDataFrame(rows, "play_count double, prediction double")
    got = metrics.rating_error(df).first()
    assert (got.test_rows, got.scored_rows, got.dropped_rows) == (4, 3, 1)
    want = RegressionEvaluator(labelCol="play_count", predictionCol="prediction").evaluate(df.dropna())
    assert got.rmse == pytest.approx(want)


def test_per_class_metrics_nulls(spark):
    classes = spark.createDataFrame([(0, "A"), (1, "B"), (2, "C")], "class int, genre string")
    scored = spark.createDataFrame([(0, 0), (0, 0), (1, 0), (2, 2)], "class int, prediction int")
    got = {r["class"]: r for r in metrics.per_class_metrics(scored, classes, label="class").collect()}
    assert (got[1].support, got[1].predicted, got[1].precision, got[1].recall) == (1, 0, None, 0.0)
    assert math.isclose(got[0].precision, 2 / 3) and got[0].recall == 1.0
