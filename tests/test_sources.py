"""Sources and sinks: text lines, delimited round trips, attribute schemas, inventories."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql.types import DoubleType, StringType

from playlens.sources import attributes, inventory, text


def test_line_counts_include_last_line_and_gzip(spark, workdir):
    folder = os.path.join(workdir, "lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("one\ntwo\nthree")
    with gzip.open(os.path.join(folder, "b.txt.gz"), "wt") as f:
        f.write("four\nfive\n")
    counts = inventory.dataset_line_counts(spark, {"lines": folder}).collect()
    assert [(r.dataset, r.records) for r in counts] == [("lines", 5)]


def test_dataset_sizes_skip_empty_files(spark, workdir):
    folder = os.path.join(workdir, "sizes")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("12345")
    open(os.path.join(folder, "empty.txt"), "w").close()
    other = os.path.join(workdir, "other")
    os.makedirs(other)
    with open(os.path.join(other, "b.txt"), "w") as f:
        f.write("123")
    rows = {r.dataset: r for r in inventory.dataset_sizes(spark, {"sizes": folder, "other": other}).collect()}
    assert (rows["sizes"].files, rows["sizes"].bytes, rows["sizes"].rank) == (1, 5, 2)
    assert (rows["other"].files, rows["other"].bytes, rows["other"].rank) == (1, 3, 1)


def test_delimited_round_trip_keeps_spaces_nulls_and_empties(spark, workdir):
    df = spark.createDataFrame(
        [("u1", " SOA", 3), ("u2", None, 4), ("u3", "", 5), ("u4", "SOB ", 6)],
        "user_id string, song_id string, play_count bigint",
    )
    path = os.path.join(workdir, "out")
    text.write_delimited(df, path)
    back = text.read_delimited(spark, path, "user_id string, song_id string, play_count bigint")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_write_refuses_existing_path(spark, workdir):
    df = spark.createDataFrame([("a",)], "v string")
    path = os.path.join(workdir, "exists")
    text.write_delimited(df, path)
    with pytest.raises(Exception):
        text.write_delimited(df, path)
    assert text.read_delimited(spark, path, "v string").count() == 1


def attrs(spark, rows):
    return spark.createDataFrame(rows, "feature_set string, line_no int, name string, type string")


def test_attribute_struct_in_line_order(spark):
    rows = [("f", 3, "id ", "string"), ("f", 1, "x", "real"), ("f", 2, "y", "NUMERIC"), ("g", 1, "z", "STRING")]
    schema = attributes.attribute_struct(attrs(spark, rows), "f")
    assert [(f.name, type(f.dataType)) for f in schema.fields] == [("x", DoubleType), ("y", DoubleType), ("id", StringType)]
    assert [f.metadata["line_no"] for f in schema.fields] == [1, 2, 3]


def test_unknown_type_word_is_an_error(spark):
    rows = [("f", 1, "x", "real"), ("f", 2, "y", "integer")]
    with pytest.raises(attributes.AttributeSchemaError, match="integer"):
        attributes.attribute_struct(attrs(spark, rows), "f")
    flagged = {(r.position, r.valid, r.data_type) for r in attributes.attribute_schema(attrs(spark, rows)).collect()}
    assert flagged == {(1, False, "double"), (2, False, None)}


def test_columns_must_match_attribute_list(spark):
    schema = attributes.attribute_struct(attrs(spark, [("f", 1, "x", "real"), ("f", 2, "y", "real")]), "f")
    df = spark.createDataFrame([(1.0, 2.0)], "y double, x double")
    with pytest.raises(attributes.AttributeSchemaError):
        attributes.apply_attribute_schema(df, schema)


def test_read_csv_with_attributes_keeps_large_and_tiny_numbers(spark, workdir):
    path = os.path.join(workdir, "features.csv")
    with open(path, "w") as f:
        f.write("1234567890.5,0.0000000004,'TR1'\n")
    rows = [("f", 1, "x", "real"), ("f", 2, "y", "NUMERIC"), ("f", 3, "raw_track_id", "string")]
    df = attributes.read_with_attributes(spark, path, attrs(spark, rows), "f")
    assert tuple(df.first()) == (1234567890.5, 4e-10, "'TR1'")
