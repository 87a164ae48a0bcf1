"""Jobs that write, export or inventory files."""

from __future__ import annotations

import os

import pytest

from playlens.plans import catalog, cleaning, inventory, listening
from playlens.sources.tables import INPUT_TABLES


def test_export_refuses_an_existing_folder(spark, sf0001, workdir):
    path = os.path.join(workdir, "export")
    plays = cleaning.clean_triplets_frame(spark, sf0001)
    cleaning.export_plays(plays, path)
    with pytest.raises(Exception):
        cleaning.export_plays(plays, path)
    back = spark.read.schema(cleaning.EXPORT_SCHEMA).csv(path)
    assert back.count() == plays.count()


def test_dataset_sizes_rank_all_inputs(spark, sf001):
    rows = inventory.dataset_sizes(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(INPUT_TABLES) + 1))
    assert {r.dataset for r in rows} == set(INPUT_TABLES)
    for r in rows:
        assert r.bytes == os.path.getsize(os.path.join(sf001, f"{r.dataset}.parquet"))
        assert r.files == 1
    assert all(a.bytes <= b.bytes for a, b in zip(rows, rows[1:]))


def test_profile_row(spark, sf0001):
    row = listening.listening_profile(spark, sf0001).first()
    assert row.rows == cleaning.read_triplets_typed(spark, sf0001).count()
    assert row.min_user_plays >= 0


def test_unknown_type_word_fails_the_moments_load(spark, odd):
    assert catalog.load_moments_by_attributes(spark, odd).count() > 0
    assert catalog.attribute_schema(spark, odd).where("feature_set = 'rhythm_histogram' AND valid").count() == 0


def test_moments_file_must_follow_the_attribute_order(spark, sf0001, workdir):
    from playlens.sources.attributes import AttributeSchemaError
    from playlens.sources.tables import read_table

    folder = os.path.join(workdir, "tables")
    for name in ("audio_attributes", "genre_labels"):
        read_table(spark, sf0001, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    moments = read_table(spark, sf0001, "moments_features")
    reordered = moments.select("sd2", "sd1", *[c for c in moments.columns if c not in ("sd1", "sd2")])
    reordered.write.parquet(os.path.join(folder, "moments_features.parquet"))
    with pytest.raises(AttributeSchemaError):
        catalog.load_moments_by_attributes(spark, folder)
