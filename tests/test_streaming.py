"""Streaming jobs: results equal the batch jobs, also after a stop and restart."""

from __future__ import annotations

import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from playlens.operators import cleaning, listening
from playlens.plans import cleaning as cleaning_jobs
from playlens.sources.tables import Tables
from playlens.streaming import triplets as streams
from playlens.streaming.updates import add_updates, create_updates, latest_batch, read_updates, write_snapshot


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, v if v is not None else 0) for v in t))


def split_into_files(spark, sf_dir, folder, parts=4, late_first=True):
    """Copy the reports into several files; the latest reports arrive first."""
    raw = Tables(spark, sf_dir).triplets
    bucket = F.ntile(parts).over(Window.orderBy(F.col("logged_at").desc() if late_first else "logged_at"))
    tagged = raw.withColumn("_part", bucket)
    for i in range(1, parts + 1):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    files = []
    for i in range(1, parts + 1):
        sub = os.path.join(folder, f"part{i}")
        files += [os.path.join(sub, f) for f in sorted(os.listdir(sub)) if f.endswith(".parquet")]
    arrivals = os.path.join(folder, "arrivals")
    os.makedirs(arrivals)
    return files, arrivals


def arrive(files, arrivals, start, stop):
    for i, path in enumerate(files[start:stop], start=start):
        os.link(path, os.path.join(arrivals, f"{i:04d}.parquet"))


def wait_for_batches(query, n, timeout=120):
    deadline = time.time() + timeout
    while time.time() < deadline:
        progress = query.recentProgress
        if sum(1 for p in progress if p["numInputRows"] > 0) >= n:
            return
        time.sleep(0.5)
    raise AssertionError("stream made no progress")


def test_clean_stream_restarts_without_loss_or_duplicates(spark, sf0001, workdir):
    files, arrivals = split_into_files(spark, sf0001, workdir)
    base = os.path.join(workdir, "out")
    mismatches = Tables(spark, sf0001).mismatches
    arrive(files, arrivals, 0, 2)
    reports = streams.report_stream(spark, arrivals, max_files_per_trigger=1)
    first = streams.start_clean_stream(reports, mismatches, f"{base}/clean", f"{base}/quarantine", f"{base}/cp",
                                       available_now=False, interval="200 milliseconds")
    for q in first:
        wait_for_batches(q, 1)
        q.stop()
    arrive(files, arrivals, 2, len(files))
    reports = streams.report_stream(spark, arrivals, max_files_per_trigger=1)
    for q in streams.start_clean_stream(reports, mismatches, f"{base}/clean", f"{base}/quarantine", f"{base}/cp"):
        q.awaitTermination()
    assert rows(spark.read.parquet(f"{base}/clean")) == rows(cleaning_jobs.clean_triplets_frame(spark, sf0001))
    assert rows(spark.read.parquet(f"{base}/quarantine")) == rows(cleaning.quarantine(Tables(spark, sf0001).triplets))


def test_totals_and_upsert_streams_survive_restart(spark, sf0001, workdir):
    files, arrivals = split_into_files(spark, sf0001, workdir)
    arrive(files, arrivals, 0, 1)

    def run(available_now):
        reports = streams.report_stream(spark, arrivals, max_files_per_trigger=1)
        trigger = {"available_now": available_now, "interval": "200 milliseconds"}
        return [
            streams.song_totals_stream(reports, f"{workdir}/songs", f"{workdir}/cp_songs", **trigger),
            streams.pair_totals_stream(reports, f"{workdir}/pairs", f"{workdir}/cp_pairs", **trigger),
            streams.latest_counts_stream(reports, f"{workdir}/latest", f"{workdir}/cp_latest", **trigger),
        ]

    for q in run(False):
        wait_for_batches(q, 1)
        q.stop()
    # As if the next batch had been cut off while it was written: some of its rows are there already.
    part = cleaning.latest_counts(cleaning.upsert_reports(spark.read.parquet(arrivals).limit(20)))
    add_updates(part, f"{workdir}/latest", 1)
    arrive(files, arrivals, 1, len(files))
    for q in run(True):
        q.awaitTermination()

    typed = cleaning.valid_plays(Tables(spark, sf0001).triplets)
    want_songs = listening.song_totals(typed)
    got_songs = latest_batch(["song_id"])(read_updates(spark, f"{workdir}/songs", streams.SONG_TOTALS_SCHEMA))
    assert rows(got_songs) == rows(want_songs)

    pairs = latest_batch(["user_id", "song_id"])(read_updates(spark, f"{workdir}/pairs", streams.PAIR_TOTALS_SCHEMA))
    want_users = typed.groupBy("user_id").agg(
        F.sum("play_count").alias("plays"), F.count(F.lit(1)).alias("rows"), F.count_distinct("song_id").alias("songs"))
    assert rows(streams.user_totals_from_pairs(pairs)) == rows(want_users)

    latest = cleaning.latest_counts(read_updates(spark, f"{workdir}/latest", streams.COUNTS_SCHEMA))
    assert rows(latest) == rows(cleaning.latest_counts(cleaning.upsert_reports(Tables(spark, sf0001).triplets)))


def test_half_written_and_repeated_batches_do_no_harm(spark, workdir):
    schema, path, now = streams.SONG_TOTALS_SCHEMA, f"{workdir}/updates", latest_batch(["song_id"])
    create_updates(spark, path, schema)
    assert now(read_updates(spark, path, schema)).count() == 0
    batches = [[("a", 1, 1), ("b", 2, 1)], [("a", 5, 2), ("c", 3, 1)], [("c", 4, 2)]]
    add_updates(spark.createDataFrame(batches[0], schema), path, 0)
    add_updates(spark.createDataFrame(batches[1][:1], schema), path, 1)  # cut off after its first row
    write_snapshot(read_updates(spark, path, schema), now, f"{workdir}/snapshot")
    for batch in (1, 1, 2):
        add_updates(spark.createDataFrame(batches[batch], schema), path, batch)
    for snapshot in (None, f"{workdir}/snapshot"):
        assert rows(now(read_updates(spark, path, schema, snapshot))) == [("a", 5, 2), ("b", 2, 1), ("c", 4, 2)]
    plan = read_updates(spark, path, schema, f"{workdir}/snapshot")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch" in plan


def test_state_of_streams_is_kept_on_disk(spark):
    streams.keep_state_on_disk(spark)
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
