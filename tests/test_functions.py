"""Column functions on hand-made edge cases."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from playlens.functions import bare_track_id, binary_label, count_rejection, fixed_width, parsed_count, unit_hash

COUNTS = [
    ("7", 7), (" 7", 7), ("\t12 ", 12), ("00012", 12), ("0", 0), ("10", 10), ("9", 9),
    ("", None), ("   ", None), ("-2", None), ("+5", None), ("4.0", None), ("1e3", None),
    ("NaN", None), ("n/a", None), ("٣", None), ("12\n", None), ("999999999999999999", 999999999999999999),
    ("1234567890123456789", None), (None, None),
]


def test_parsed_count(spark):
    df = spark.createDataFrame([(t,) for t, _ in COUNTS], "play_count string")
    got = [r[0] for r in df.select(parsed_count("play_count")).collect()]
    assert got == [n for _, n in COUNTS]


def test_count_rejection_reasons(spark):
    df = spark.createDataFrame([(None,), ("x",), ("000",), (" 3",), ("-1",)], "play_count string")
    got = [r[0] for r in df.select(count_rejection("play_count")).collect()]
    assert got == ["null_count", "bad_count", "zero_count", None, "bad_count"]


def test_numeric_order_not_text_order(spark):
    df = spark.createDataFrame([("9",), ("10",)], "play_count string")
    got = [r[0] for r in df.select(parsed_count("play_count").alias("n")).orderBy(F.col("n").desc()).collect()]
    assert got == [10, 9]


def test_fixed_width_cuts(spark):
    # Made-up check lines: a full one, a short one and a blank one.
    full = "ERROR: <SOAAAAAAAAAAAAAAAA TRBBBBBBBBBBBBBBBB> Artist  -  Title  !=  Other  -  Title"
    rows = [(full,), ("ERROR: <SOSHORT",), ("",), ("ERROR:",)]
    df = spark.createDataFrame(rows, "value string")
    got = df.select(fixed_width("value", 9, 18), fixed_width("value", 28, 18)).collect()
    assert tuple(got[0]) == ("SOAAAAAAAAAAAAAAAA", "TRBBBBBBBBBBBBBBBB")
    assert tuple(got[1]) == ("SOSHORT", "")
    assert tuple(got[2]) == ("", "")
    assert tuple(got[3]) == ("", "")


def test_fixed_width_counts_code_points(spark):
    df = spark.createDataFrame([("ÉRROR: <SOAAAAAAAAAAAAAAAA TR1",)], "value string")
    assert df.select(fixed_width("value", 9, 18)).first()[0] == "SOAAAAAAAAAAAAAAAA"


def test_bare_track_id(spark):
    rows = [("'TRX'",), ("  'TRX' ",), ("TRX",), ("'trx'",), ("'T'R'X'",)]
    got = [r[0] for r in spark.createDataFrame(rows, "raw_track_id string").select(bare_track_id()).collect()]
    assert got == ["TRX", "TRX", "TRX", "trx", "TRX"]


def test_binary_label(spark):
    rows = [("Electronic",), ("electronic",), (None,), (" Electronic",), ("ELECTRONIC",)]
    got = [r[0] for r in spark.createDataFrame(rows, "genre string").select(binary_label("genre")).collect()]
    assert got == [1, 0, 0, 0, 0]


def test_unit_hash_matches_definition(spark):
    keys = ["TR0000000000000001", "TRZZZZZZZZZZZZZZZZ", "a:b", ""]
    got = [r[0] for r in spark.createDataFrame([(k,) for k in keys], "k string").select(unit_hash("5", F.col("k"))).collect()]
    want = [int(hashlib.md5(f"5:{k}".encode()).hexdigest()[:8], 16) / 2**32 for k in keys]
    assert got == want
