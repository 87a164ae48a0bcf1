"""Track features and their labels: key cleaning, label joins, class indexes.

Feature and label tables are keyed by track.  Genre and style tables are
catalog-sized; the joins are plain equi-joins and Spark picks broadcast or
sort-merge from the measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.labels import binary_label
from playlens.functions.text import bare_track_id, strip_spaces
from playlens.operators.tables import filter_not_null

# The ten method-of-moments numbers and the five the models use.
MOMENT_COLUMNS = ("sd1", "sd2", "sd3", "sd4", "sd5", "a1", "a2", "a3", "a4", "a5")
MODEL_FEATURES = ("sd1", "sd5", "a1", "a2", "a5")
POSITIVE_GENRE = "Electronic"


def clean_track_ids(features: DataFrame, numbers: Sequence[str] = MOMENT_COLUMNS) -> DataFrame:
    """Replace the quoted raw_track_id by the bare track_id, keeping the numbers."""
    return features.select(bare_track_id("raw_track_id").alias("track_id"), *numbers)


def merge_labels(genres: DataFrame, styles: DataFrame, on: str = "track_id") -> DataFrame:
    """Each genre row with the style rows of its track (null when none)."""
    return genres.join(styles.select(on, "style"), on, "left").select(on, "genre", "style")


def attach_labels(features: DataFrame, labels: DataFrame, on: str = "track_id") -> DataFrame:
    """Inner join of features and labels on the bare track ID."""
    return features.join(labels, on, "inner")


def with_binary_label(df: DataFrame, col: str = "genre", positive: str = POSITIVE_GENRE, out: str = "label") -> DataFrame:
    return df.withColumn(out, binary_label(col, positive))


def labelled_tracks(moments: DataFrame, genres: DataFrame, numbers: Sequence[str] = MOMENT_COLUMNS) -> DataFrame:
    """Moments rows joined to top-genre rows, with the binary Electronic label."""
    joined = attach_labels(clean_track_ids(moments, numbers), genres.select("track_id", "genre"))
    return with_binary_label(joined)


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows without a null in any of `cols`."""
    return filter_not_null(df, cols)


def class_index(df: DataFrame, col: str, out: str = "class_index") -> DataFrame:
    """Index of each value of `col`: 0 for the most frequent, ties by value.

    Values are counted in one aggregation; only the small table of distinct
    values is ordered, then joined back.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy(F.col("_n").desc(), F.col(col).asc())
    index = counts.select(col, (F.row_number().over(order) - 1).cast("int").alias(out))
    return df.join(index, col, "inner")


def normal_form(label: str) -> Column:
    """Underscores as spaces, stripped, in lower case; null if nothing is left."""
    return F.nullif(F.lower(strip_spaces(F.replace(F.col(label), F.lit("_"), F.lit(" ")))), F.lit(""))


def agreed_labels(labels: DataFrame, label: str, on: str = "track_id") -> DataFrame:
    """One row per track: its label if all of its labels agree, and a status.

    Spelling variants agree, and get the spelling that is most frequent in the whole table
    (ties: the smaller text).  The status is 'agreed', 'conflict' or 'missing'.
    """
    formed = labels.select(on, label, normal_form(label).alias("_form"))
    texts = formed.where("_form is not null").groupBy("_form", label).agg(F.count("*").alias("_rows"))
    spellings = texts.groupBy("_form").agg(F.min(F.struct(-F.col("_rows"), F.col(label))).getField(label).alias("_spelling"))
    tracks = formed.groupBy(on).agg(F.min("_form").alias("_form"), F.max("_form").alias("_last"))
    status = F.when(F.col("_form").isNull(), "missing").when(F.col("_form") == F.col("_last"), "agreed").otherwise("conflict")
    return tracks.withColumn("status", status).join(spellings, "_form", "left").select(
        on, F.when(F.col("status") == "agreed", F.col("_spelling")).alias(label), "status"
    )
