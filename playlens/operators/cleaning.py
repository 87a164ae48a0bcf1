"""Cleaning of play-count reports and of the song/track check lines.

Play counts arrive as text; they are validated once (`typed_triplets`) and
invalid rows go to a quarantine with a reason instead of silently vanishing.
Songs whose audio failed the match check are removed with an anti join on the
song ID.  The mismatch list is a catalog-sized side table: Spark broadcasts it
when its measured size is under the broadcast threshold and falls back to a
sort-merge anti join when it is not, so no size is assumed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.counts import count_rejection, parsed_count
from playlens.functions.text import fixed_width
from playlens.operators.tables import parse_fixed_width

# Fixed-width layout of a check line: "ERROR: <" song ID, space, track ID, "> ".
SONG_FIELD = (9, 18)
TRACK_FIELD = (28, 18)

TRIPLET_COLUMNS = ("user_id", "song_id", "play_count", "logged_at")


def typed_triplets(raw: DataFrame, count_col: str = "play_count") -> DataFrame:
    """Replace the play-count text by its bigint value (null when invalid).

    No row is dropped; zero is kept as 0.
    """
    return raw.withColumn(count_col, parsed_count(count_col))


def valid_plays(raw: DataFrame, count_col: str = "play_count", min_count: int = 1) -> DataFrame:
    """Rows whose count is a clean whole number of at least `min_count`, typed."""
    typed = typed_triplets(raw, count_col)
    return typed.where(F.col(count_col) >= min_count)


def plays_above(raw: DataFrame, threshold: int = 8, count_col: str = "play_count") -> DataFrame:
    """Rows whose valid count is strictly above `threshold`, typed.

    The filter applies to single user-song rows; no per-user or per-song
    minimum is implied.
    """
    return typed_triplets(raw, count_col).where(F.col(count_col) > threshold)


def quarantine(raw: DataFrame, count_col: str = "play_count") -> DataFrame:
    """Rows whose count fails validation, unchanged, with a `reason` column."""
    return raw.withColumn("reason", count_rejection(count_col)).where(F.col("reason").isNotNull())


def check_pairs(lines: DataFrame, accepted: bool | None = None) -> DataFrame:
    """Cut song and track IDs from raw check lines by character position.

    Columns: value, [accepted], song_id, track_id.  Short or blank lines give
    empty strings, never nulls.
    """
    if accepted is not None:
        lines = lines.withColumn("accepted", F.lit(accepted))
    keep = ["value"] + (["accepted"] if accepted is not None else [])
    return parse_fixed_width(lines, {"song_id": SONG_FIELD, "track_id": TRACK_FIELD}, keep=keep)


def mismatched_songs(mismatch_lines: DataFrame) -> DataFrame:
    """Distinct song IDs of the mismatch lines (column song_id)."""
    return mismatch_lines.select(fixed_width("value", *SONG_FIELD).alias("song_id")).distinct()


def effective_mismatch_pairs(mismatch_lines: DataFrame, accepted_lines: DataFrame) -> DataFrame:
    """Distinct mismatch (song_id, track_id) pairs not accepted by hand.

    Truncated lines give pairs with an empty song ID.  Accepted pairs that were
    never listed as mismatches have no effect.
    """
    listed = check_pairs(mismatch_lines).select("song_id", "track_id")
    accepted = check_pairs(accepted_lines).select("song_id", "track_id")
    return listed.join(accepted, ["song_id", "track_id"], "left_anti").distinct()


def remove_songs(triplets: DataFrame, songs: DataFrame, song_col: str = "song_id") -> DataFrame:
    """Drop every row whose song equals a listed song exactly.

    A left anti join: repeated songs on the right change nothing, and rows
    with a null song never match, so they stay.
    """
    listed = songs.select(F.col("song_id").alias(song_col)).distinct()
    return triplets.join(listed, song_col, "left_anti").select(*triplets.columns)


def remove_mismatches(triplets: DataFrame, mismatch_lines: DataFrame) -> DataFrame:
    """Drop plays of every song named in the mismatch lines."""
    return remove_songs(triplets, mismatched_songs(mismatch_lines))


def remove_mismatches_except_accepted(
    triplets: DataFrame, mismatch_lines: DataFrame, accepted_lines: DataFrame
) -> DataFrame:
    """Drop plays of mismatched songs unless all their listed pairs were accepted.

    A song with one accepted and one unaccepted track stays excluded.
    """
    excluded = effective_mismatch_pairs(mismatch_lines, accepted_lines).select("song_id")
    return remove_songs(triplets, excluded)


def clean_plays(raw: DataFrame, mismatch_lines: DataFrame) -> DataFrame:
    """Valid plays (count at least 1) of songs that passed the match check."""
    return remove_mismatches(valid_plays(raw), mismatch_lines).select(*TRIPLET_COLUMNS)


def dedupe(df: DataFrame) -> DataFrame:
    """One copy of each exactly repeated row (nulls compare equal)."""
    return df.dropDuplicates()


def latest_counts(reports: DataFrame) -> DataFrame:
    """Each (user_id, song_id)'s report with the latest logged_at.

    Ties on logged_at go to the higher count.  Input rows must already have a
    valid bigint play_count and a non-null song_id.  Taking the maximum of
    (logged_at, play_count) is associative and idempotent, so merging the same
    reports again or in any batch order gives the same table, and the
    aggregation combines map-side before the shuffle, which keeps a hot
    account's many reports from piling up in one task.
    """
    latest = F.max(F.struct(F.col("logged_at"), F.col("play_count"))).alias("latest")
    return reports.groupBy("user_id", "song_id").agg(latest).select(
        "user_id",
        "song_id",
        F.col("latest.play_count").alias("play_count"),
        F.col("latest.logged_at").alias("logged_at"),
    )


def upsert_reports(raw: DataFrame) -> DataFrame:
    """Reports eligible for the current-state table: valid count, non-null song."""
    return valid_plays(raw).where(F.col("song_id").isNotNull()).select(*TRIPLET_COLUMNS)

