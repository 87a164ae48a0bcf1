"""Values at the edge of what the jobs meet: signed zeros, infinities, huge totals, lost digits."""

import datetime

import pytest
from pyspark.sql import functions as F

from playlens.operators import cleaning, listening, metrics, profiling
from playlens.plans import catalog, sampling
from playlens.sources.text import read_delimited, write_delimited


def test_constant_column_has_no_correlation(spark):
    rows = [(0.0131336, float(k)) for k in range(400)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(4)
    found = {(r["col_a"], r["col_b"]): r["corr"] for r in profiling.pearson_matrix(df, ["a", "b"]).collect()}
    assert found["a", "b"] is None and found["a", "a"] is None and found["b", "b"] == 1.0


def test_signed_zeros_tie(spark):
    df = spark.createDataFrame([(0.0, 1), (-0.0, 0)], "score double, label int")
    assert metrics.auroc(df).first()["auroc"] == 0.5
    assert metrics.auroc_binned(df).first()["auroc"] == 0.5


def test_binned_area_with_infinite_scores_and_without_rows(spark):
    df = spark.createDataFrame([(float("inf"), 1), (1.0, 0), (2.0, 0), (float("-inf"), 0)], "score double, label int")
    # The two highest scores share a bin, so one of three pairs counts half.
    assert metrics.auroc_binned(df).first()["auroc"] == pytest.approx(5 / 6)
    assert tuple(metrics.auroc_binned(df.where("label > 5")).first()) == (0, 0, None)


def test_nan_features_are_kept(spark):
    packed = catalog.assembled(spark.createDataFrame([(float("nan"), 1.0)], "a double, b double"), ["a", "b"])
    assert str(packed.first()["features"][0]) == "nan"


def test_huge_totals_fall_in_their_band(spark):
    df = spark.createDataFrame([(999999999999999999,)], "plays bigint")
    assert listening.band_histogram(df, "plays", 100, "songs").first()["band"] == 9999999999999999


def test_empty_song_id_of_a_listed_pair_is_excluded(spark):
    plays = spark.createDataFrame([("u", "", 1), ("u", "SO1", 1)], "user_id string, song_id string, play_count int")
    lines = spark.createDataFrame([("ERROR: <",)], "value string")
    kept = cleaning.remove_mismatches_except_accepted(plays, lines, lines.limit(0)).collect()
    assert [r["song_id"] for r in kept] == ["SO1"]


def test_exported_timestamps_keep_microseconds(spark, workdir):
    at = datetime.datetime(2026, 1, 5, 10, 11, 12, 123457)
    df = spark.createDataFrame([("a", at)], "name string, logged_at timestamp")
    write_delimited(df, f"{workdir}/export")
    assert read_delimited(spark, f"{workdir}/export", df.schema).collect() == df.collect()


def test_profile_keeps_small_values_exactly(spark, sf0001):
    least = spark.read.parquet(f"{sf0001}/moments_features.parquet").agg(F.min("a1")).first()[0]
    profile = catalog.audio_feature_profile(spark, sf0001)
    assert least in {value for row in profile.collect() for value in row}


def test_split_takes_weights_and_seed(spark, sf001):
    split = sampling.train_test_split(spark, sf001, weights=(70, 30), seed=100)
    share = split.agg(F.avg((F.col("split") == "train").cast("int"))).first()[0]
    assert share == pytest.approx(0.7, abs=0.08)


def test_counted_ratings_weigh_the_error(spark):
    plain = spark.createDataFrame([(9, 10.0)] * 3 + [(12, None), (20, 17.0)], "play_count int, prediction double")
    counted = plain.groupBy("play_count", "prediction").agg(F.count("*").alias("n"))
    assert metrics.rating_error(counted, rows="n").collect() == metrics.rating_error(plain).collect()
