"""Generic table operators."""

from __future__ import annotations

import os

from playlens.operators import tables
from playlens.operators.classification import assemble, fit_pipeline
from playlens.operators.profiling import correlation_matrix
from playlens.sources.text import read_inferred

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler


def test_projection_and_filters(spark):
    df = spark.createDataFrame([("a", "1", None), ("b", "x", 2.0), ("a", "3", 4.0)], "k string, n string, v double")
    assert tables.select_as(df, {"n": "count", "k": "key"}).columns == ["count", "key"]
    assert tables.drop_columns(df, ["v"]).columns == ["k", "n"]
    cast = tables.cast_columns(df, {"n": "bigint"})
    assert [r.n for r in cast.orderBy("k", "v").collect()] == [1, 3, None]
    assert tables.filter_equal(df, k="a", n="3").count() == 1
    assert tables.filter_not_null(df, ["v"]).count() == 2
    assert sorted(r.k for r in tables.distinct_values(df, ["k"]).collect()) == ["a", "b"]
    assert {r.k: r["count"] for r in tables.label_counts(df, "k").collect()} == {"a": 2, "b": 1}
    counts = {r.dataset: r.records for r in tables.row_counts({"x": df, "y": df.limit(1)}).collect()}
    assert counts == {"x": 3, "y": 1}
    assert tables.union_all(df, df).count() == 6


def test_parse_fixed_width(spark):
    lines = spark.createDataFrame([("abcdefghij",), ("ab",)], "value string")
    got = [tuple(r) for r in tables.parse_fixed_width(lines, {"head": (1, 3), "tail": (8, 5)}).collect()]
    assert got == [("abcdefghij", "abc", "hij"), ("ab", "ab", "")]


def test_read_inferred(spark, workdir):
    path = os.path.join(workdir, "f.csv")
    with open(path, "w") as f:
        f.write("1,2.5,x\n3,4.0,y\n")
    df = read_inferred(spark, path)
    assert [t for _, t in df.dtypes] == ["int", "double", "string"]


def test_correlation_matrix_methods(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 4.0), (3.0, 9.0), (4.0, 16.0)], "a double, b double")
    spearman = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(df, ["a", "b"], "spearman").collect()}
    pearson = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert abs(spearman[("a", "b")] - 1.0) < 1e-12
    assert pearson[("a", "b")] < 1.0


def test_fit_pipeline(spark):
    rows = [(float(i), float(i % 2), i % 2) for i in range(40)]
    df = spark.createDataFrame(rows, "x double, y double, label int")
    model = fit_pipeline(df, [VectorAssembler(inputCols=["x", "y"], outputCol="features"), LogisticRegression(maxIter=5)])
    assert model.transform(df).where("prediction = label").count() >= 35
    assert assemble(df, ["x", "y"]).columns[-1] == "features"
