"""Saved labellers, feature-set comparison, style model and type inference."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from playlens.plans import classification
from playlens.sources.inference import compare_types
from playlens.sources.tables import Tables


def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_saved_labeller_on_new_tracks(spark, sf001, odd):
    labelled = classification.label_new_tracks(spark, sf01()).cache()
    truth = Tables(spark, sf01()).genres.where("genre is not null").withColumnRenamed("genre", "truth")
    judged = labelled.where("genre is not null").join(truth, "track_id")
    right, rows = judged.agg(F.avg((F.col("genre") == F.col("truth")).cast("int")), F.count("*")).first()
    most = judged.groupBy("truth").count().agg(F.max("count")).first()[0]
    assert rows >= 300 and right >= most / rows - 0.02
    assert labelled.where("genre is not null").select("genre").distinct().count() > 2

    # On odd rows: none of the training tracks, every other row once, and a genre exactly for complete rows.
    found = classification.label_new_tracks(spark, odd).toPandas()
    train, _ = classification.split(classification.complete_labelled(spark, odd).where("genre is not null"), F.col("track_id"), "100", 0.7)
    rows = classification.labels.clean_track_ids(Tables(spark, odd).moments).join(train.select("track_id").distinct(), "track_id", "left_anti")
    complete = rows.where(classification.all_finite(classification.FEATURES))
    assert sorted(found.track_id) == sorted(r.track_id for r in rows.collect())
    assert sorted(found.track_id[found.genre.notna()]) == sorted(r.track_id for r in complete.collect())


def test_electronic_by_feature_set(spark):
    rows = {r.feature_set: r for r in classification.electronic_by_feature_set(spark, sf01()).collect()}
    assert {name: r.features for name, r in rows.items()} == {"area_of_moments": 20, "lpc": 20, "mfcc": 26, "spectral": 16}
    for r in rows.values():
        assert r.test_positives >= 30 and r.auroc >= 0.8


def test_style_classifier(spark):
    row = classification.style_one_vs_rest(spark, sf01()).first()
    assert row.classes == 22 and row.test_rows >= 300 and row.accuracy > 1 / 22


def test_types_of_ragged_lines(spark):
    lines = [
        "1,2.5,'TR1'", "NaN,-1.0E-5,x", "Infinity,.5", ",,", '3,"4","a,""b"""', "", "7,1e,,",
    ]
    files = spark.createDataFrame([("f", line) for line in lines], "feature_set string, value string")
    attributes = spark.createDataFrame(
        [("f", 1, "a", "real"), ("f", 2, "b", "NUMERIC"), ("f", 3, "c", "STRING"), ("g", 1, "d", "odd")],
        "feature_set string, line_no int, name string, type string",
    )
    assert sorted(tuple(r) for r in compare_types(files, attributes).collect()) == [
        ("f", 1, "double", 5, "double", True), ("f", 2, "double", 5, "string", False),
        ("f", 3, "string", 3, "string", True), ("f", 4, None, 0, None, False), ("g", 1, None, 0, None, False),
    ]
