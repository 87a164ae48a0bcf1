"""Global-order helpers against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from playlens.operators.ordering import dense_index, preceding_sums, ranked_top


def test_preceding_sums_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(g, v, rng.randint(0, 9)) for g in ("a", "b", "c") for v in rng.sample(range(1000), 200)]
    df = spark.createDataFrame(rows, "g string, v int, w int").repartition(5)
    got = {(r.g, r.v): r.before_w for r in preceding_sums(df, ["v"], ["w"], groups=["g"], ranges=7).collect()}
    for g, v, _ in rows:
        assert got[(g, v)] == sum(w for g2, v2, w in rows if g2 == g and v2 < v)


def test_preceding_sums_do_not_depend_on_range_count(spark):
    df = spark.createDataFrame([(i, 1) for i in range(300)], "v int, w int")
    a = sorted(tuple(r) for r in preceding_sums(df, ["v"], ["w"], ranges=1).collect())
    b = sorted(tuple(r) for r in preceding_sums(df.repartition(9), ["v"], ["w"], ranges=13).collect())
    assert a == b
    assert a[-1] == (299, 1, 299)


def test_dense_index_is_dense_and_ordered(spark):
    keys = spark.createDataFrame([("b",), ("a",), ("c",), ("a",), (None,)], "k string")
    got = sorted(tuple(r) for r in dense_index(keys, "k", "i").collect())
    assert got == [("a", 0), ("b", 1), ("c", 2)]


def test_ranked_top_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "k string, n int")
    got = [tuple(r) for r in ranked_top(df, [F.col("n").desc(), F.col("k").asc()], 3).collect()]
    assert got == [(1, "c", 9), (2, "a", 5), (3, "b", 5)]
