"""Classifiers and the recommender learn the signal in the tables.

Quality marks use the sf0.1 tables, whose held-out split has enough
Electronic tracks for a stable AUROC.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from playlens.operators import metrics, recommendation
from playlens.plans import classification, recommendation as recommendation_jobs


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_logistic_regression_quality(spark, sf01):
    row = classification.electronic_classifier(spark, sf01).first()
    assert row.test_positives >= 30
    assert row.auroc >= 0.85
    assert row.train_rows + row.test_rows == classification.complete_labelled(spark, sf01).count()


def test_model_comparison(spark, sf01):
    rows = {r.model: r for r in classification.electronic_classifier_comparison(spark, sf01).collect()}
    assert rows["logistic"].auroc >= 0.85
    assert rows["forest"].auroc >= 0.85
    assert rows["tree"].auroc >= 0.7
    for r in rows.values():
        assert r.weighted_recall == r.accuracy


def test_scores_and_coefficients(spark, sf01):
    scores = classification.logistic_electronic_scores(spark, sf01)
    assert metrics.auroc(scores).first().auroc >= 0.85
    assert scores.where((F.col("score") > 0.5) != (F.col("prediction") == 1)).count() == 0
    weights = {r.term: r.weight for r in classification.logistic_coefficients(spark, sf01).collect()}
    assert list(weights) == ["sd1", "sd5", "a1", "a2", "a5", "intercept"]
    assert weights["a1"] > 0
    for job, mark in ((classification.random_forest_electronic, 0.85), (classification.decision_tree_electronic, 0.7)):
        assert metrics.auroc(job(spark, sf01)).first().auroc >= mark


def test_one_vs_rest(spark, sf01):
    summary = classification.genre_one_vs_rest(spark, sf01).first()
    _, test, _ = classification.genre_split(spark, sf01)
    class0_share = test.where("class = 0").count() / test.count()
    assert summary.test_rows >= 300
    assert summary.accuracy >= class0_share - 0.02
    per_class = {r.genre: r for r in classification.genre_one_vs_rest_per_class(spark, sf01).collect()}
    assert per_class["Electronic"].support >= 30
    assert per_class["Electronic"].recall >= 0.3


def test_als_recovers_a_low_rank_table(spark):
    # Made-up ratings of rank two: 200 users, 60 songs, every pair rated.
    rows = [(f"u{u}", f"s{i}", 1 + (u % 5) * (i % 4) + (u % 3) * (i % 7)) for u in range(200) for i in range(60)]
    ratings = spark.createDataFrame(rows, "user_id string, song_id string, play_count bigint")
    split = recommendation.with_rating_split(ratings, "12345", 0.8)
    model = recommendation.fit_recommender(split.where("split = 'train'").drop("split"), max_iter=10)
    err = metrics.rating_error(model.score(split.where("split = 'test'").drop("split"))).first()
    assert err.rmse < 1.0
    assert err.dropped_rows == 0


def test_recommendations_are_ranked_and_distinct(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    recs = recommendation_jobs.song_recommendations(spark, sf).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    train_users = recommendation_jobs.ratings_with_split(spark, sf).where("split = 'train'").select("user_id").distinct().count()
    assert len(by_user) == train_users
    for items in by_user.values():
        items.sort(key=lambda r: r.rank)
        assert [r.rank for r in items] == list(range(1, len(items) + 1))
        assert len({r.song_id for r in items}) == len(items)
        assert all(a.score >= b.score for a, b in zip(items, items[1:]))


def test_factors_cover_training_ids(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    factors = recommendation_jobs.als_factors(spark, sf)
    train = recommendation_jobs.ratings_with_split(spark, sf).where("split = 'train'")
    assert factors.where("kind = 'user'").count() == train.select("user_id").distinct().count()
    assert factors.where("kind = 'song'").count() == train.select("song_id").distinct().count()
    assert factors.where(F.size("factors") != 10).count() == 0
    err = recommendation_jobs.als_rating_error(spark, sf).first()
    assert err.test_rows == err.scored_rows + err.dropped_rows


def test_unseen_users_are_dropped_and_counted(spark):
    # Made-up ratings; user "new" only appears in the held-out rows.
    train = spark.createDataFrame(
        [(f"u{u}", f"s{i}", 1 + (u + i) % 5) for u in range(20) for i in range(10)],
        "user_id string, song_id string, play_count bigint",
    )
    test = spark.createDataFrame([("u1", "s1", 3), ("new", "s1", 4), ("u2", "unknown", 2)],
                                 "user_id string, song_id string, play_count bigint")
    model = recommendation.fit_recommender(train, max_iter=3)
    err = metrics.rating_error(model.score(test)).first()
    assert (err.test_rows, err.scored_rows, err.dropped_rows) == (3, 1, 2)
    assert err.rmse is not None
