"""Jobs that validate and clean play-count reports and check lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import cleaning
from playlens.operators.review import review_queue
from playlens.plans.common import COUNT_SQL, SONG_CUT_SQL, TRACK_CUT_SQL
from playlens.session import new_scratch_dir
from playlens.sources.tables import INPUT_SCHEMAS, Tables
from playlens.sources.text import read_delimited, read_lines, write_delimited


def read_triplets_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play-count reports with play_count as a bigint (null when not a clean number)."""
    return cleaning.typed_triplets(Tables(spark, data_dir).triplets)


READ_TRIPLETS_TYPED_SQL = f"""
SELECT user_id, song_id, {COUNT_SQL} AS play_count, logged_at FROM listen_triplets
"""


def quarantine_bad_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose count fails validation, as delivered, with the reason."""
    return cleaning.quarantine(Tables(spark, data_dir).triplets)


QUARANTINE_BAD_TRIPLETS_SQL = f"""
SELECT user_id, song_id, play_count, logged_at,
       CASE WHEN play_count IS NULL THEN 'null_count'
            WHEN ({COUNT_SQL}) IS NULL THEN 'bad_count'
            ELSE 'zero_count' END AS reason
FROM listen_triplets
WHERE play_count IS NULL OR ({COUNT_SQL}) IS NULL OR ({COUNT_SQL}) = 0
"""


def parse_check_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song and track IDs cut from every mismatch and hand-accepted line."""
    t = Tables(spark, data_dir)
    return cleaning.check_pairs(t.mismatches, accepted=False).unionByName(
        cleaning.check_pairs(t.accepted, accepted=True)
    )


PARSE_CHECK_LINES_SQL = f"""
SELECT value, false AS accepted, {SONG_CUT_SQL} AS song_id, {TRACK_CUT_SQL} AS track_id FROM sid_mismatches
UNION ALL
SELECT value, true AS accepted, {SONG_CUT_SQL} AS song_id, {TRACK_CUT_SQL} AS track_id FROM sid_accepted
"""


def remove_mismatched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report except plays of songs named in the mismatch lines."""
    t = Tables(spark, data_dir)
    return cleaning.remove_mismatches(t.triplets, t.mismatches)


REMOVE_MISMATCHED_SONGS_SQL = f"""
SELECT t.* FROM listen_triplets t
WHERE NOT EXISTS (SELECT 1 FROM sid_mismatches m WHERE {SONG_CUT_SQL} = t.song_id)
"""


def remove_mismatches_except_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports without plays of mismatched songs, keeping fully accepted songs."""
    t = Tables(spark, data_dir)
    return cleaning.remove_mismatches_except_accepted(t.triplets, t.mismatches, t.accepted)


EFFECTIVE_PAIRS_SQL = f"""
SELECT DISTINCT {SONG_CUT_SQL} AS song_id, {TRACK_CUT_SQL} AS track_id FROM sid_mismatches
EXCEPT
SELECT {SONG_CUT_SQL} AS song_id, {TRACK_CUT_SQL} AS track_id FROM sid_accepted
"""

REMOVE_MISMATCHES_EXCEPT_ACCEPTED_SQL = f"""
WITH excluded AS ({EFFECTIVE_PAIRS_SQL})
SELECT t.* FROM listen_triplets t
WHERE NOT EXISTS (SELECT 1 FROM excluded e WHERE e.song_id = t.song_id)
"""


def effective_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatch pairs with a song ID that are not accepted by hand."""
    t = Tables(spark, data_dir)
    return cleaning.effective_mismatch_pairs(t.mismatches, t.accepted).where(F.col("song_id") != "")


EFFECTIVE_MISMATCHES_SQL = f"SELECT * FROM ({EFFECTIVE_PAIRS_SQL}) WHERE song_id <> ''"


def mismatch_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failed song/track checks with both names, those that cost the most plays first."""
    t = Tables(spark, data_dir)
    return review_queue(t.triplets, t.mismatches, t.accepted)


MISMATCH_REVIEW_QUEUE_SQL = f"""
WITH e AS ({EFFECTIVE_MISMATCHES_SQL}),
l AS (SELECT {SONG_CUT_SQL} AS song_id, {TRACK_CUT_SQL} AS track_id, substring(min(value), 48) AS names FROM sid_mismatches GROUP BY 1, 2),
v AS (SELECT user_id, song_id, {COUNT_SQL} AS n FROM listen_triplets),
p AS (SELECT song_id, CAST(sum(n) AS BIGINT) AS plays, count(DISTINCT user_id) AS listeners FROM v WHERE n >= 1 GROUP BY 1)
SELECT row_number() OVER (ORDER BY coalesce(plays, 0) DESC, e.song_id, e.track_id) AS position, e.song_id, e.track_id,
       trim(CASE WHEN contains(names, '!=') THEN substring(names, 1, strpos(names, '!=') - 1) ELSE names END, ' ') AS song_name,
       trim(CASE WHEN contains(names, '!=') THEN substring(names, strpos(names, '!=') + 2) END, ' ') AS track_name,
       coalesce(plays, 0) AS plays, coalesce(listeners, 0) AS listeners
FROM e JOIN l ON e.song_id = l.song_id AND e.track_id = l.track_id LEFT JOIN p ON p.song_id = e.song_id
"""


def dedupe_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each exactly repeated report."""
    return cleaning.dedupe(Tables(spark, data_dir).triplets)


DEDUPE_TRIPLETS_SQL = "SELECT DISTINCT * FROM listen_triplets"


def filter_plays_above(spark: SparkSession, data_dir: str, threshold: int = 8) -> DataFrame:
    """Reports whose count is strictly above the threshold (8 by default)."""
    return cleaning.plays_above(Tables(spark, data_dir).triplets, threshold)


FILTER_PLAYS_ABOVE_SQL = f"""
SELECT user_id, song_id, {COUNT_SQL} AS play_count, logged_at FROM listen_triplets
WHERE ({COUNT_SQL}) > 8
"""


def clean_triplets_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid plays of songs that passed the match check (not yet written)."""
    t = Tables(spark, data_dir)
    return cleaning.clean_plays(t.triplets, t.mismatches)


CLEAN_TRIPLETS_SQL = f"""
WITH v AS (SELECT user_id, song_id, {COUNT_SQL} AS play_count, logged_at FROM listen_triplets)
SELECT user_id, song_id, play_count, logged_at FROM v
WHERE play_count >= 1
  AND NOT EXISTS (SELECT 1 FROM sid_mismatches m WHERE {SONG_CUT_SQL} = v.song_id)
"""


def write_clean_triplets(spark: SparkSession, data_dir: str, output_dir: str, quarantine_dir: str) -> None:
    """Clean the reports and write two Parquet tables: cleaned plays and quarantine."""
    raw = Tables(spark, data_dir).triplets
    cleaning.quarantine(raw).write.mode("errorifexists").parquet(quarantine_dir)
    clean_triplets_frame(spark, data_dir).write.mode("errorifexists").parquet(output_dir)


def clean_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, validate and clean the reports, write the cleaned and quarantine
    tables under the scratch folder, and return the cleaned table as written."""
    base = new_scratch_dir(spark, "clean_triplets")
    write_clean_triplets(spark, data_dir, f"{base}/clean", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/clean")


def clean_delivered_triplets(spark: SparkSession, reports_path: str, mismatches_path: str) -> DataFrame:
    """Clean play counts straight from delivered text: tab-separated reports and check lines.

    Writes the cleaned and quarantine tables under the scratch folder, like
    `clean_triplets`, and returns the cleaned table as written.
    """
    base = new_scratch_dir(spark, "clean_delivered_triplets")
    raw = read_delimited(spark, reports_path, INPUT_SCHEMAS["listen_triplets"], sep="\t", line_breaks=True)
    cleaning.quarantine(raw).write.parquet(f"{base}/quarantine")
    cleaning.clean_plays(raw, read_lines(spark, mismatches_path)).write.parquet(f"{base}/clean")
    return spark.read.parquet(f"{base}/clean")


def mismatch_removal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, plays and songs before and after mismatch cleaning, one row."""
    t = Tables(spark, data_dir)
    valid = cleaning.valid_plays(t.triplets)
    flagged = valid.join(
        cleaning.mismatched_songs(t.mismatches).withColumn("_removed", F.lit(True)), "song_id", "left"
    )
    removed = F.coalesce(F.col("_removed"), F.lit(False))
    summary = flagged.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(~removed).alias("rows_after"),
        F.coalesce(F.sum("play_count"), F.lit(0)).cast("bigint").alias("plays_before"),
        F.coalesce(F.sum(F.when(~removed, F.col("play_count"))), F.lit(0)).cast("bigint").alias("plays_after"),
        F.count_distinct(F.when(removed, F.col("song_id"))).alias("songs_removed"),
    )
    share = F.lit(1.0) - F.try_divide(F.col("rows_after").cast("double"), F.col("rows_before").cast("double"))
    return summary.withColumn("removed_share", share)


MISMATCH_REMOVAL_SUMMARY_SQL = f"""
WITH v AS (SELECT song_id, {COUNT_SQL} AS n FROM listen_triplets),
mm AS (SELECT DISTINCT {SONG_CUT_SQL} AS song_id FROM sid_mismatches),
f AS (SELECT v.song_id, v.n, mm.song_id IS NOT NULL AS removed FROM v LEFT JOIN mm ON v.song_id = mm.song_id
      WHERE v.n >= 1)
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE NOT removed) AS rows_after,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS plays_before,
       CAST(coalesce(sum(n) FILTER (WHERE NOT removed), 0) AS BIGINT) AS plays_after,
       count(DISTINCT song_id) FILTER (WHERE removed) AS songs_removed,
       1 - CAST(count(*) FILTER (WHERE NOT removed) AS DOUBLE) / nullif(count(*), 0) AS removed_share
FROM f
"""


def upsert_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest reported count per song, merged into a stored table."""
    target = new_scratch_dir(spark, "play_counts")
    merge_play_counts(spark, None, Tables(spark, data_dir).triplets, target)
    return spark.read.parquet(target)


def merge_play_counts(spark: SparkSession, current: str | None, reports: DataFrame, target: str) -> None:
    """Write the table at `current`, updated with new reports, to the new folder `target`.

    The latest report of a user and song wins, and of equally late ones the highest count.  So
    merging the same reports again, or in any order, gives the same table.
    """
    updates = cleaning.upsert_reports(reports)
    if current is not None:
        updates = updates.unionByName(spark.read.parquet(current))
    cleaning.latest_counts(updates).write.mode("errorifexists").parquet(target)


UPSERT_PLAY_COUNTS_SQL = f"""
WITH v AS (SELECT user_id, song_id, {COUNT_SQL} AS play_count, logged_at FROM listen_triplets),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, song_id ORDER BY logged_at DESC, play_count DESC) AS rn
      FROM v WHERE play_count >= 1 AND song_id IS NOT NULL)
SELECT user_id, song_id, play_count, logged_at FROM r WHERE rn = 1
"""


def export_clean_triplets_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned plays as a headerless CSV folder (never overwriting) and
    return the folder read back under the declared schema."""
    path = new_scratch_dir(spark, "clean_triplets_csv")
    export_plays(clean_triplets_frame(spark, data_dir), path)
    return read_delimited(spark, path, EXPORT_SCHEMA, line_breaks=True)


EXPORT_ROWS_PER_FILE = 1_000_000
EXPORT_SCHEMA = "user_id string, song_id string, play_count bigint"


def export_plays(plays: DataFrame, path: str) -> None:
    """Write user_id, song_id, play_count as headerless CSV; fail if `path` exists.

    A file that may hold line breaks is read by one task, so files have a limit of rows.
    """
    write_delimited(
        plays.select("user_id", "song_id", "play_count"), path, mode="errorifexists", rows_per_file=EXPORT_ROWS_PER_FILE
    )


EXPORT_CLEAN_TRIPLETS_CSV_SQL = f"""
WITH v AS (SELECT user_id, song_id, {COUNT_SQL} AS play_count FROM listen_triplets)
SELECT user_id, song_id, play_count FROM v
WHERE play_count >= 1
  AND NOT EXISTS (SELECT 1 FROM sid_mismatches m WHERE {SONG_CUT_SQL} = v.song_id)
"""
