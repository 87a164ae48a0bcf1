"""Profiles and correlations on small tables with awkward values."""

from __future__ import annotations

import math

import pandas as pd

from playlens.operators import profiling


def test_describe_handles_one_row_constant_and_nulls(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (None, 5.0, None)], "x double, c double, z double")
    rows = {r.feature: r for r in profiling.describe_columns(df, ["x", "c", "z"]).collect()}
    assert (rows["x"].n, rows["x"].mean, rows["x"].stddev) == (1, 1.0, None)
    assert (rows["c"].n, rows["c"].stddev, rows["c"].min_value, rows["c"].max_value) == (2, 0.0, 5.0, 5.0)
    assert (rows["z"].n, rows["z"].mean, rows["z"].min_value) == (0, None, None)


def test_pearson_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.1, 3.0), (3.0, 5.9, 3.0)], "a double, b double, c double")
    corr = {(r.col_a, r.col_b): r.corr for r in profiling.pearson_matrix(df, ["a", "b", "c"]).collect()}
    assert corr[("a", "a")] == 1.0 and corr[("c", "c")] is None
    assert corr[("a", "c")] is None and corr[("c", "b")] is None
    assert math.isclose(corr[("a", "b")], corr[("b", "a")])
    assert math.isclose(corr[("a", "b")], pd.Series([1, 2, 3.0]).corr(pd.Series([2, 4.1, 5.9])))


def test_spearman_matches_pandas_with_ties(spark):
    data = pd.DataFrame({"a": [1, 2, 2, 3, 5, 5, 5, 8.0], "b": [3, 1, 4, 1, 5, 9, 2, 6.0]})
    df = spark.createDataFrame(data).repartition(3)
    corr = {(r.col_a, r.col_b): r.corr for r in profiling.spearman_matrix(df, ["a", "b"]).collect()}
    want = data["a"].rank(method="average").corr(data["b"].rank(method="average"))
    assert math.isclose(corr[("a", "b")], want, rel_tol=1e-12)


def test_prune_walks_columns_in_order():
    rows = [{"col_a": a, "col_b": b, "corr": v} for (a, b), v in {
        ("x", "x"): 1.0, ("y", "y"): 1.0, ("z", "z"): 1.0,
        ("x", "y"): 0.95, ("y", "x"): 0.95, ("x", "z"): -0.92, ("z", "x"): -0.92,
        ("y", "z"): 0.1, ("z", "y"): 0.1}.items()]
    assert profiling.prune_correlated(rows, ["x", "y", "z"], 0.9) == [
        ("x", 1, True, None), ("y", 2, False, "x"), ("z", 3, False, "x")]
    assert profiling.prune_correlated([{"col_a": "x", "col_b": "y", "corr": None}], ["x", "y"]) == [
        ("x", 1, True, None), ("y", 2, True, None)]


def test_finite_rows_drop_nan_and_infinity(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (None,)], "x double")
    assert profiling.finite_rows(df, ["x"]).count() == 1


def test_planted_correlations_leave_the_five_model_features(spark, sf001):
    from playlens.operators.labels import MODEL_FEATURES
    from playlens.plans import catalog

    rows = catalog.prune_correlated_features(spark, sf001).orderBy("position").collect()
    assert tuple(r.feature for r in rows if r.kept) == MODEL_FEATURES
    assert {r.feature: r.dropped_for for r in rows if not r.kept} == {
        "sd2": "sd1", "sd3": "sd1", "sd4": "sd1", "a3": "sd5", "a4": "sd5"}


def test_spearman_null_cases(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    assert {r.corr for r in profiling.spearman_matrix(one, ["a", "b"]).collect()} == {None}
    const = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, c double")
    got = {(r.col_a, r.col_b): r.corr for r in profiling.spearman_matrix(const, ["a", "c"]).collect()}
    assert got[("a", "a")] == 1.0
    assert got[("c", "c")] is None and got[("a", "c")] is None and got[("c", "a")] is None
