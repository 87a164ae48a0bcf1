"""Cleaning operators: anti joins, accepted pairs, quarantine and upserts."""

from __future__ import annotations

import datetime

from playlens.operators import cleaning
from playlens.plans.cleaning import merge_play_counts

T0 = datetime.datetime(2026, 1, 5, 0, 0, 0)
# Made-up 18-character song and track IDs.
SO1, SO2, SO9 = "SO" + "1" * 16, "SO" + "2" * 16, "SO" + "9" * 16
TRA, TRB, TRC, TRZ = "TR" + "A" * 16, "TR" + "B" * 16, "TR" + "C" * 16, "TR" + "Z" * 16


def line(song: str, track: str) -> str:
    # A made-up mismatch line in the fixed-width layout.
    return f"ERROR: <{song} {track}> Someone  -  Something  !=  Else  -  Other"


def test_remove_songs_keeps_nulls_and_ignores_duplicates(spark):
    triplets = spark.createDataFrame(
        [("u1", SO1, "3", T0), ("u1", SO2, "4", T0), ("u2", None, "5", T0), ("u2", SO1, "1", T0)],
        "user_id string, song_id string, play_count string, logged_at timestamp",
    )
    lines = spark.createDataFrame([(line(SO1, TRA),), (line(SO1, TRA),), ("",)], "value string")
    kept = cleaning.remove_mismatches(triplets, lines)
    assert kept.columns == triplets.columns
    assert sorted((r.user_id, r.song_id or "") for r in kept.collect()) == [("u1", SO2), ("u2", "")]


def test_song_with_one_unaccepted_track_stays_excluded(spark):
    mismatches = spark.createDataFrame(
        [(line(SO1, TRA),), (line(SO1, TRB),), (line(SO2, TRC),)], "value string"
    )
    accepted = spark.createDataFrame([(line(SO1, TRA),), (line(SO2, TRC),), (line(SO9, TRZ),)], "value string")
    pairs = sorted(tuple(r) for r in cleaning.effective_mismatch_pairs(mismatches, accepted).collect())
    assert pairs == [(SO1, TRB)]


def test_quarantine_keeps_rows_unchanged(spark):
    raw = spark.createDataFrame(
        [("u", "s", " 7", T0), ("u", "s", "0", T0), ("u", "s", None, T0), ("u", "s", "7.5", T0)],
        "user_id string, song_id string, play_count string, logged_at timestamp",
    )
    bad = cleaning.quarantine(raw).collect()
    assert sorted((r.play_count or "", r.reason) for r in bad) == [("", "null_count"), ("0", "zero_count"), ("7.5", "bad_count")]
    assert [r.play_count for r in cleaning.valid_plays(raw).collect()] == [7]


def reports(spark, rows):
    return spark.createDataFrame(rows, "user_id string, song_id string, play_count bigint, logged_at timestamp")


def test_latest_counts_prefers_later_then_higher(spark):
    later = T0 + datetime.timedelta(hours=1)
    df = reports(spark, [("u", "s", 5, T0), ("u", "s", 3, later), ("u", "s", 4, later), ("v", "s", 1, T0)])
    got = sorted(tuple(r) for r in cleaning.latest_counts(df).collect())
    assert got == [("u", "s", 4, later), ("v", "s", 1, T0)]


def test_merge_is_idempotent_and_order_free(spark, workdir):
    later = T0 + datetime.timedelta(days=1)
    columns = "user_id string, song_id string, play_count string, logged_at timestamp"
    first = spark.createDataFrame([("u", "s", " 5", later), ("u", "t", "2", T0), ("u", None, "2", T0)], columns)
    second = spark.createDataFrame([("u", "s", "9", T0), ("u", "t", "3", later), ("u", "t", "n/a", later)], columns)
    for name, order in (("a", (first, second, second)), ("b", (second, first))):
        table = None
        for step, part in enumerate(order):
            target = f"{workdir}/{name}{step}"
            merge_play_counts(spark, table, part, target)
            table = target
        assert sorted(tuple(r) for r in spark.read.parquet(table).collect()) == [("u", "s", 5, later), ("u", "t", 3, later)]


def test_dedupe_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([("u", None, "1", T0), ("u", None, "1", T0), ("u", None, "2", T0)],
                               "user_id string, song_id string, play_count string, logged_at timestamp")
    assert cleaning.dedupe(df).count() == 2


def test_plays_above_is_strict(spark):
    raw = spark.createDataFrame([(c,) for c in ["5", "6", "8", "9"]], "play_count string")
    assert sorted(r[0] for r in cleaning.plays_above(raw, 5).collect()) == [6, 8, 9]
    assert [r[0] for r in cleaning.plays_above(raw, 8).collect()] == [9]


def test_class_index_most_frequent_first_ties_by_text(spark):
    from playlens.operators.labels import class_index

    df = spark.createDataFrame([("z",), ("z",), ("c",), ("b",)], "genre string")
    got = {r.genre: r.class_index for r in class_index(df, "genre").collect()}
    assert got == {"z": 0, "b": 1, "c": 2}
