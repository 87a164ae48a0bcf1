"""Cross-validated thresholds, free places in a popularity list, and names in check lines."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from playlens.operators import tuning
from playlens.operators.light_listeners import popular_fill
from playlens.operators.review import checked_names
from playlens.plans.classification import tune_electronic_classifier


def test_best_threshold_equals_trying_every_score(spark):
    rng = random.Random(3)
    rows = [(p, int(rng.random() < 0.2), round(rng.random(), 2)) for p in (0.0, 0.1) for _ in range(300)]
    expected = {}
    for penalty in (0.0, 0.1):
        own = [(label, score) for p, label, score in rows if p == penalty]
        tried = []
        for threshold in {score for _, score in own}:
            predicted = [label for label, score in own if score >= threshold]
            tried.append((2 * sum(predicted) / (len(predicted) + sum(label for label, _ in own)), threshold))
        expected[penalty] = max(tried)
    found = tuning.best_thresholds(spark.createDataFrame(rows, "penalty double, label int, score double")).collect()
    assert {r.penalty: (pytest.approx(r.validation_f1), r.threshold) for r in found} == expected


def test_rows_are_scored_once_by_models_that_never_saw_their_key(spark, monkeypatch):
    def keys(rows):
        return {r.key for r in rows.select("key").collect()}

    def score(learned, own, keep):
        assert learned and not learned & keys(own)
        return own.select(*keep, F.lit(0.5).alias("score"))

    monkeypatch.setattr(tuning, "fit_logistic", lambda train, reg: keys(train))
    monkeypatch.setattr(tuning, "binary_scores", score)
    train = spark.createDataFrame([(f"k{n}", n % 2) for n in range(60)] * 2, "key string, label int")
    scores = tuning.held_out_scores(train, F.col("key"), [0.0, 0.3], seed="folds")
    assert {r.penalty: r["count"] for r in scores.groupBy("penalty").count().collect()} == {0.0: 120, 0.3: 120}


def test_tuned_classifier_finds_electronic_tracks(spark, sf001):
    rows = tune_electronic_classifier(spark, sf001).collect()
    assert [r.penalty for r in rows] == [0.0, 0.01, 0.1, 0.3]
    best = max(rows, key=lambda r: (r.validation_f1, -r.penalty))
    assert [r.penalty for r in rows if r.chosen] == [best.penalty]
    assert best.recall > 0


def test_most_popular_songs_left_to_each_user(spark):
    rng = random.Random(5)
    songs = [f"s{n:02}" for n in range(30)]
    taken = {"none": [], "top": songs[:12], "all": songs, "gaps": songs[1:20:2]} | {
        f"u{n}": rng.sample(songs, rng.randint(1, 28)) for n in range(20)
    }
    wanted = {user: rng.randint(1, 10) for user in taken}
    found = popular_fill(
        spark.createDataFrame([(u, s) for u, own in taken.items() for s in own], "user_id string, song_id string"),
        spark.createDataFrame(list(wanted.items()), "user_id string, wanted long"),
        spark.createDataFrame([(s, n) for n, s in enumerate(songs)], "song_id string, place long"),
    ).collect()
    expected = {(u, s) for u, own in taken.items() for s in [s for s in songs if s not in own][: wanted[u]]}
    assert len(found) == len(expected) and {(r.user_id, r.song_id) for r in found} == expected


def test_names_of_check_lines(spark):
    # Check lines made up for this test.
    ids = "ERROR: <SOAAAAAAAAAAAAAAAA TRBBBBBBBBBBBBBBBB> "
    lines = [ids + "É  -  one  !=  Zwei  -  two != 2 ", ids + " no sign ", ids[:40], ids + "!="]
    found = spark.createDataFrame([(n, line) for n, line in enumerate(lines)], "n int, value string").sort("n").select(*checked_names())
    assert [tuple(r) for r in found.collect()] == [("É  -  one", "Zwei  -  two != 2"), ("no sign", None), ("", None), ("", "")]
