"""Streaming jobs run to completion over the reports available now.

Each run keeps its outputs and checkpoints in a fresh folder under the
scratch root; pointing the same functions in playlens.streaming.triplets at a
folder that keeps receiving files turns them into continuous jobs.  `max_files`
limits the files of one micro-batch, so a backlog is read in steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.operators.cleaning import latest_counts
from playlens.plans.common import COUNT_SQL
from playlens.session import new_scratch_dir
from playlens.sources.tables import Tables
from playlens.streaming import triplets
from playlens.streaming.updates import latest_batch, read_updates


def run_clean_stream(spark: SparkSession, data_dir: str, base: str, max_files_per_trigger: int | None = None) -> None:
    t = Tables(spark, data_dir)
    reports = triplets.report_stream(spark, t.path("listen_triplets"), max_files_per_trigger)
    for query in triplets.start_clean_stream(reports, t.mismatches, f"{base}/clean", f"{base}/quarantine", f"{base}/checkpoints"):
        query.awaitTermination()


def stream_clean_triplets(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Clean the report stream into an appended table; return that table."""
    base = new_scratch_dir(spark, "stream_clean_triplets")
    run_clean_stream(spark, data_dir, base, max_files)
    return spark.read.parquet(f"{base}/clean")


def stream_song_play_totals(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Running plays and rows per song from the report stream."""
    base = new_scratch_dir(spark, "stream_song_play_totals")
    reports = triplets.report_stream(spark, Tables(spark, data_dir).path("listen_triplets"), max_files)
    triplets.song_totals_stream(reports, f"{base}/updates", f"{base}/checkpoint").awaitTermination()
    return latest_batch(["song_id"])(read_updates(spark, f"{base}/updates", triplets.SONG_TOTALS_SCHEMA))


def stream_user_play_totals(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Running plays, rows and distinct songs per user from the report stream."""
    base = new_scratch_dir(spark, "stream_user_play_totals")
    reports = triplets.report_stream(spark, Tables(spark, data_dir).path("listen_triplets"), max_files)
    triplets.pair_totals_stream(reports, f"{base}/updates", f"{base}/checkpoint").awaitTermination()
    pairs = latest_batch(["user_id", "song_id"])(read_updates(spark, f"{base}/updates", triplets.PAIR_TOTALS_SCHEMA))
    return triplets.user_totals_from_pairs(pairs)


def stream_daily_song_plays(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Running plays and rows per song and UTC day from the report stream."""
    base = new_scratch_dir(spark, "stream_daily_song_plays")
    reports = triplets.report_stream(spark, Tables(spark, data_dir).path("listen_triplets"), max_files)
    triplets.daily_song_totals_stream(reports, f"{base}/updates", f"{base}/checkpoint").awaitTermination()
    return latest_batch(["song_id", "day"])(read_updates(spark, f"{base}/updates", triplets.DAILY_TOTALS_SCHEMA))


def stream_upsert_play_counts(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Apply the report stream to the current-state table of latest counts."""
    base = new_scratch_dir(spark, "stream_upsert_play_counts")
    reports = triplets.report_stream(spark, Tables(spark, data_dir).path("listen_triplets"), max_files)
    triplets.latest_counts_stream(reports, f"{base}/updates", f"{base}/checkpoint").awaitTermination()
    latest_counts(read_updates(spark, f"{base}/updates", triplets.COUNTS_SCHEMA)).write.parquet(f"{base}/current")
    return spark.read.parquet(f"{base}/current")


STREAM_SONG_PLAY_TOTALS_SQL = f"""
WITH v AS (SELECT song_id, {COUNT_SQL} AS n FROM listen_triplets)
SELECT song_id, CAST(sum(n) AS BIGINT) AS plays, count(*) AS rows FROM v WHERE n >= 1 AND song_id IS NOT NULL GROUP BY song_id
"""

STREAM_USER_PLAY_TOTALS_SQL = f"""
WITH v AS (SELECT user_id, song_id, {COUNT_SQL} AS n FROM listen_triplets)
SELECT user_id, CAST(sum(n) AS BIGINT) AS plays, count(*) AS rows, count(DISTINCT song_id) AS songs
FROM v WHERE n >= 1 GROUP BY user_id
"""
