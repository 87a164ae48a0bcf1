"""Sampling, rebalancing and splitting jobs on the labelled tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import labels, sampling
from playlens.plans.common import LABELLED_SQL, unit_hash_sql
from playlens.sources.tables import Tables

LABELLED_COLUMNS = ("track_id", "sd1", "sd5", "a1", "a2", "a5", "genre", "label")
SPLIT_SEED = "5"
TRAIN_SHARE = 0.75
DRAW_SEED = 123


def labelled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return labels.labelled_tracks(t.moments, t.genres).select(*LABELLED_COLUMNS)


_LABELLED_COLUMNS_SQL = f"SELECT {', '.join(LABELLED_COLUMNS)} FROM ({LABELLED_SQL})"


def bootstrap_sample(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = DRAW_SEED) -> DataFrame:
    """Exactly n labelled rows drawn with replacement (default n: label-0 rows)."""
    rows = labelled_tracks(spark, data_dir)
    if n is None:
        n = rows.where(F.col("label") == 0).count()
    return sampling.bootstrap_sample(rows, n, seed)


def oversample_minority(spark: SparkSession, data_dir: str, seed: int = DRAW_SEED) -> DataFrame:
    """Majority rows once plus minority draws up to the majority size."""
    return sampling.oversample_minority(labelled_tracks(spark, data_dir), "label", seed)


def stratified_sample(spark: SparkSession, data_dir: str, fractions: dict | None = None, seed: str = "1") -> DataFrame:
    """Each class sampled at its own fraction (default 0.5 and 0.5) by track hash."""
    fractions = fractions if fractions is not None else {0: 0.5, 1: 0.5}
    return sampling.stratified_sample(labelled_tracks(spark, data_dir), "label", fractions, F.col("track_id"), seed)


STRATIFIED_SAMPLE_SQL = f"""
SELECT * FROM ({_LABELLED_COLUMNS_SQL}) WHERE label IN (0, 1) AND {unit_hash_sql('1', 'track_id')} < 0.5
"""


def train_test_split(
    spark: SparkSession, data_dir: str, weights: tuple[float, float] = (TRAIN_SHARE, 1 - TRAIN_SHARE), seed: str = SPLIT_SEED
) -> DataFrame:
    """Labelled rows marked 'train' or 'test' by track hash: 75/25 with seed 5 unless asked otherwise."""
    share = weights[0] / sum(weights)
    return sampling.with_split(labelled_tracks(spark, data_dir), F.col("track_id"), str(seed), share)


TRAIN_TEST_SPLIT_SQL = f"""
SELECT *, CASE WHEN {unit_hash_sql('5', 'track_id')} >= 0.75 THEN 'test' ELSE 'train' END AS split
FROM ({_LABELLED_COLUMNS_SQL})
"""


def split_then_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """75/25 split, then minority oversampling in the training part only."""
    return sampling.split_then_rebalance(
        labelled_tracks(spark, data_dir), F.col("track_id"), SPLIT_SEED, TRAIN_SHARE, "label", DRAW_SEED
    )

