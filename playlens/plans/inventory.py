"""Inventories of the input datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.sources import inventory
from playlens.sources.tables import INPUT_TABLES, table_path


def _paths(data_dir: str) -> dict[str, str]:
    return {name: table_path(data_dir, name) for name in INPUT_TABLES}


def dataset_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every input dataset, including repeats, blanks and nulls."""
    return inventory.dataset_line_counts(spark, _paths(data_dir))


DATASET_LINE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS records FROM {name}" for name in INPUT_TABLES
)


def dataset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty files and stored bytes of every input dataset, smallest first."""
    return inventory.dataset_sizes(spark, _paths(data_dir))
