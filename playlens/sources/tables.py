"""The input tables of a data folder.

Each table is stored under `<data_dir>/<name>.parquet`, either one Parquet file
or a folder of part files; Spark reads both the same way, prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from playlens.schemas import schema

# The inputs of the listening and audio-feature jobs, in inventory order.
INPUT_TABLES = (
    "listen_triplets",
    "sid_mismatches",
    "sid_accepted",
    "audio_attributes",
    "moments_features",
    "feature_vectors",
    "genre_labels",
    "style_labels",
)


# Declared column types of the input tables.  Reading under a declared schema
# skips schema inference from file footers and fails loudly on a wrong type.
INPUT_SCHEMAS = {
    "listen_triplets": schema("user_id string, song_id string, play_count string, logged_at timestamp"),
    "sid_mismatches": schema("value string"),
    "sid_accepted": schema("value string"),
    "audio_attributes": schema("feature_set string, line_no int, name string, type string"),
    "moments_features": schema(
        "sd1 double, sd2 double, sd3 double, sd4 double, sd5 double, "
        "a1 double, a2 double, a3 double, a4 double, a5 double, raw_track_id string"
    ),
    "feature_vectors": StructType([
        *schema("feature_set string, raw_track_id string").fields,
        StructField("feature_values", ArrayType(FloatType(), True), True),
    ]),
    "genre_labels": schema("track_id string, genre string"),
    "style_labels": schema("track_id string, style string"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table; known tables are read under their declared schema."""
    declared = INPUT_SCHEMAS.get(name)
    reader = spark.read.schema(declared) if declared is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Tables:
    """Lazy access to the input tables of one data folder."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def triplets(self) -> DataFrame:
        return self.read("listen_triplets")

    @property
    def mismatches(self) -> DataFrame:
        return self.read("sid_mismatches")

    @property
    def accepted(self) -> DataFrame:
        return self.read("sid_accepted")

    @property
    def attributes(self) -> DataFrame:
        return self.read("audio_attributes")

    @property
    def moments(self) -> DataFrame:
        return self.read("moments_features")

    @property
    def vectors(self) -> DataFrame:
        return self.read("feature_vectors")

    @property
    def genres(self) -> DataFrame:
        return self.read("genre_labels")

    @property
    def styles(self) -> DataFrame:
        return self.read("style_labels")
