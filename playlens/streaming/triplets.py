"""Streaming jobs over play-count reports.

Reports are read as a file stream: every new Parquet file under the source
folder is a new arrival.  No watermark is set, so late reports are never
dropped; every job is restartable from its checkpoint.

* Cleaning appends to two file sinks (clean plays and quarantine), which are
  exactly-once through their own commit logs.
* Upserts add each micro-batch's latest reports to a folder of updates.  The current
  table is the latest report per key, so no stream state is kept.
* Totals keep their aggregation state in Spark's checkpointed state store and add the
  keys that a micro-batch changed.  The current table is, per key, the row of the latest batch.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playlens.functions.dates import utc_day
from playlens.operators import cleaning
from playlens.schemas import schema
from playlens.session import RECOMMENDED_CONF
from playlens.sources.tables import INPUT_SCHEMAS
from playlens.streaming.updates import add_updates, create_updates

STATE_STORE_CONF = (
    "spark.sql.streaming.stateStore.providerClass",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
)


def report_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the reports stored at `path`.

    `path` is a folder of Parquet files or a single Parquet file; a single
    file is streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS["listen_triplets"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        reader = reader.option("pathGlobFilter", os.path.basename(local))
        return reader.parquet(os.path.dirname(local))
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 second")


def start_clean_stream(
    reports: DataFrame,
    mismatch_lines: DataFrame,
    clean_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start the cleaning stream: valid plays of matched songs to `clean_dir`,
    rows without a valid count to `quarantine_dir`.

    The mismatch list is static; the anti join against it is a
    stream-static join, re-planned for every micro-batch.
    """
    clean = cleaning.remove_mismatches(cleaning.valid_plays(reports), mismatch_lines).select(*cleaning.TRIPLET_COLUMNS)
    bad = cleaning.quarantine(reports)
    queries = []
    for name, frame, out in (("clean", clean, clean_dir), ("quarantine", bad, quarantine_dir)):
        writer = (
            frame.writeStream.format("parquet")
            .outputMode("append")
            .option("path", out)
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
        )
        queries.append(_trigger(writer, available_now, interval).start())
    return queries


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep the state of streams started from now on in RocksDB, outside executor memory."""
    for name in STATE_STORE_CONF:
        spark.conf.set(name, RECOMMENDED_CONF[name])


def start_totals_stream(
    reports: DataFrame,
    keys: Sequence[str | Column],
    aggregations: Sequence[Column],
    updates: str,
    schema: StructType,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep running aggregates per key in the state store; add changed keys to `updates`.

    Each micro-batch emits only the keys it changed (update mode), so the folder grows
    with the changes, not with the table.
    """
    spark = reports.sparkSession
    keep_state_on_disk(spark)
    create_updates(spark, updates, schema)
    agg = reports.groupBy(*keys).agg(*aggregations)
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: add_updates(batch, updates, batch_id)
    ).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def valid_reports(reports: DataFrame) -> DataFrame:
    """Reports with a valid count (at least 1), typed."""
    return cleaning.valid_plays(reports)


SONG_TOTALS_SCHEMA = schema("song_id string, plays bigint, rows bigint")
PAIR_TOTALS_SCHEMA = schema("user_id string, song_id string, plays bigint, rows bigint")


def song_totals_stream(reports: DataFrame, updates: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    plays = valid_reports(reports).where(F.col("song_id").isNotNull())
    return start_totals_stream(
        plays, ["song_id"],
        [F.sum("play_count").cast("bigint").alias("plays"), F.count(F.lit(1)).alias("rows")],
        updates, SONG_TOTALS_SCHEMA, checkpoint_dir, **trigger,
    )


DAILY_TOTALS_SCHEMA = schema("song_id string, day date, plays bigint, rows bigint")


def daily_song_totals_stream(reports: DataFrame, updates: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Running plays and rows per song and UTC day; a late report adds to its own day."""
    plays = valid_reports(reports).where(F.col("song_id").isNotNull())
    return start_totals_stream(
        plays, ["song_id", utc_day().alias("day")],
        [F.sum("play_count").cast("bigint").alias("plays"), F.count(F.lit(1)).alias("rows")],
        updates, DAILY_TOTALS_SCHEMA, checkpoint_dir, **trigger,
    )


def pair_totals_stream(reports: DataFrame, updates: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Running plays and rows per (user, song); distinct songs per user follow
    from the pair table, since streaming aggregation has no distinct count."""
    return start_totals_stream(
        valid_reports(reports), ["user_id", "song_id"],
        [F.sum("play_count").cast("bigint").alias("plays"), F.count(F.lit(1)).alias("rows")],
        updates, PAIR_TOTALS_SCHEMA, checkpoint_dir, **trigger,
    )


def user_totals_from_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("user_id").agg(
        F.sum("plays").cast("bigint").alias("plays"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("song_id").alias("songs"),
    )


COUNTS_SCHEMA = schema("user_id string, song_id string, play_count bigint, logged_at timestamp")


def latest_counts_stream(
    reports: DataFrame, updates: str, checkpoint_dir: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Add each micro-batch's latest report per user and song to `updates`.

    `cleaning.latest_counts` over all updates gives the current table.
    """
    create_updates(reports.sparkSession, updates, COUNTS_SCHEMA)
    writer = cleaning.upsert_reports(reports).writeStream.foreachBatch(
        lambda batch, batch_id: add_updates(cleaning.latest_counts(batch), updates, batch_id)
    ).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()
