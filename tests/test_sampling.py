"""Sampling and splitting: exact sizes, disjointness, repeatability."""

from __future__ import annotations

from pyspark.sql import functions as F

from playlens.operators import sampling
from playlens.plans import sampling as sampling_jobs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, v if v is not None else 0) for v in t))


def test_split_is_disjoint_complete_and_partition_free(spark, sf001):
    tracks = sampling_jobs.labelled_tracks(spark, sf001)
    train, test = sampling.split(tracks, F.col("track_id"), "5", 0.75)
    assert train.count() + test.count() == tracks.count()
    assert train.join(test, "track_id").count() == 0
    train2, _ = sampling.split(tracks.repartition(7), F.col("track_id"), "5", 0.75)
    assert rows(train) == rows(train2)


def test_bootstrap_draws_exactly_n_and_repeatably(spark):
    df = spark.createDataFrame([(i % 7, f"r{i % 5}") for i in range(40)], "a int, b string")
    sample = sampling.bootstrap_sample(df, 123, seed=11)
    assert sample.count() == 123
    assert sorted(r.draw for r in sample.collect()) == list(range(123))
    again = sampling.bootstrap_sample(df.repartition(6), 123, seed=11)
    assert rows(sample) == rows(again)
    other = sampling.bootstrap_sample(df, 123, seed=12)
    assert rows(sample) != rows(other)
    assert sample.join(df.distinct(), ["a", "b"], "left_anti").count() == 0


def test_bootstrap_spreads_a_hot_row(spark):
    df = spark.createDataFrame([(1, "hot")] * 2500 + [(2, "cold")], "a int, b string")
    sample = sampling.bootstrap_sample(df, 5000, seed=3, chunk_rows=100)
    assert sample.count() == 5000
    cold = sample.where("b = 'cold'").count()
    assert cold < 20
    assert rows(sample) == rows(sampling.bootstrap_sample(df.repartition(5), 5000, seed=3, chunk_rows=7))


def test_bootstrap_of_one_row(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    assert [tuple(r) for r in sampling.bootstrap_sample(df, 3).orderBy("draw").collect()] == [(0, 1, "x"), (1, 1, "x"), (2, 1, "x")]


def test_oversample_balances_classes(spark):
    df = spark.createDataFrame([(i, 0) for i in range(9)] + [(100, 1)], "id int, label int")
    out = sampling.oversample_minority(df, "label")
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts == {0: 9, 1: 9}
    assert {r.id for r in out.where("label = 1").collect()} == {100}


def test_stratified_drops_unlisted_classes(spark):
    df = spark.createDataFrame([(f"t{i}", i % 3) for i in range(300)], "track_id string, label int")
    out = sampling.stratified_sample(df, "label", {0: 1.0, 1: 0.5}, F.col("track_id"), "1")
    labels = {r.label for r in out.collect()}
    assert labels == {0, 1}
    assert out.where("label = 0").count() == 100


def test_split_then_rebalance_never_leaks(spark, sf001):
    out = sampling_jobs.split_then_rebalance(spark, sf001)
    train = out.where("split = 'train'")
    test = out.where("split = 'test'")
    assert train.select("track_id").intersect(test.select("track_id")).count() == 0
    counts = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    assert counts[0] == counts[1]
    plain = sampling.with_split(sampling_jobs.labelled_tracks(spark, sf001), F.col("track_id"), "5", 0.75)
    assert rows(test) == rows(plain.where("split = 'test'"))
