"""Approximate operators against exact answers on skewed data."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from playlens.operators import listening
from playlens.operators.sketches import heavy_hitters
from playlens.plans import cleaning as cleaning_jobs
from playlens.plans import listening as listening_jobs


def skewed(spark, n=60000, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        r = rng.random()
        key = "hot" if r < 0.3 else f"k{int(1 / (rng.random() + 1e-3))}" if r < 0.7 else f"tail{rng.randint(0, 20000)}"
        rows.append((key if rng.random() > 0.001 else None, rng.randint(1, 20)))
    return spark.createDataFrame(rows, "key string, w bigint").repartition(8), rows


def test_heavy_hitters_guarantees(spark):
    df, rows = skewed(spark)
    total = sum(w for _, w in rows)
    exact = {}
    for k, w in rows:
        if k is not None:
            exact[k] = exact.get(k, 0) + w
    got = {r.key: r.estimate for r in heavy_hitters(df, "key", "w").collect()}
    for k, p in exact.items():
        if p > 0.001 * total:
            assert k in got
        if p < 0.0005 * total:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.0005 * total


def test_heavy_songs_on_tables(spark, sf001):
    got = {r.song_id: r.plays for r in listening_jobs.approx_heavy_songs(spark, sf001).collect()}
    exact = {r.song_id: r.plays for r in listening_jobs.song_play_totals(spark, sf001).collect()}
    total = sum(r[0] or 0 for r in cleaning_jobs.read_triplets_typed(spark, sf001).select("play_count").collect())
    for song, p in exact.items():
        if p > 0.001 * total:
            assert song in got
        if p < 0.0005 * total:
            assert song not in got
    for song, est in got.items():
        assert abs(est - exact[song]) <= 0.0005 * total


def test_heavy_listeners_on_tables(spark, sf001):
    got = {r.user_id: r.plays for r in listening_jobs.approx_heavy_listeners(spark, sf001).collect()}
    exact = {r.user_id: r.plays for r in listening_jobs.user_play_totals(spark, sf001).collect()}
    total = sum(exact.values())
    assert got, "the shared account must be reported"
    for user, p in exact.items():
        if p > 0.001 * total:
            assert user in got
        if p < 0.0005 * total:
            assert user not in got
    for user, est in got.items():
        assert abs(est - exact[user]) <= 0.0005 * total


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = listening_jobs.approx_distinct_users_and_songs(spark, sf001).first()
    triplets = cleaning_jobs.read_triplets_typed(spark, sf001)
    exact = triplets.agg(F.count_distinct("user_id").alias("u"), F.count_distinct("song_id").alias("s")).first()
    assert abs(approx.users - exact.u) <= 0.05 * exact.u
    assert abs(approx.songs - exact.s) <= 0.05 * exact.s
    assert listening_jobs.approx_distinct_users_and_songs(spark, sf001).first() == approx


def test_quantiles_within_rank_error(spark, sf001):
    got = listening_jobs.approx_song_total_quantiles(spark, sf001).orderBy("q").collect()
    totals = sorted(r.plays for r in listening_jobs.song_play_totals(spark, sf001).collect())
    n = len(totals)
    previous = None
    for row in got:
        ranks = [i + 1 for i, v in enumerate(totals) if v == row.plays]
        assert ranks, "the estimate must be a value some song takes"
        assert min(abs(r - row.q * n) for r in ranks) <= 0.01 * n + 1
        assert previous is None or row.plays >= previous
        previous = row.plays
    assert [r.q for r in got] == [0.5, 0.9, 0.99, 0.999]


def test_distinct_counts_count_null_once(spark):
    df = spark.createDataFrame([("a", None), ("a", "x"), ("b", None)], "u string, s string")
    row = listening.distinct_counts(df, {"users": "u", "songs": "s"}).first()
    assert (row.users, row.songs) == (2, 2)
