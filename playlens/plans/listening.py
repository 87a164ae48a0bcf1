"""Listening statistics jobs over the play-count reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.dates import utc_day
from playlens.operators import cleaning, listening, reach
from playlens.operators.charts import weekly_chart
from playlens.operators.ordering import ranked_top
from playlens.operators.tables import filter_equal
from playlens.plans.common import COUNT_SQL, SONG_CUT_SQL
from playlens.session import new_scratch_dir
from playlens.sources.tables import Tables
from playlens.sources.text import write_delimited


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.typed_triplets(Tables(spark, data_dir).triplets)


def top_songs_after_cleaning(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most played songs once plays of mismatched songs are removed.

    Plan: typed scan (song_id, play_count only) -> anti join with the parsed
    mismatch list -> partial and final sum per song -> per-task top-k.
    """
    t = Tables(spark, data_dir)
    plays = cleaning.typed_triplets(t.triplets).where(
        F.col("play_count").isNotNull() & F.col("song_id").isNotNull()
    )
    totals = listening.song_totals(cleaning.remove_mismatches(plays, t.mismatches))
    return listening.top_by(totals.select("song_id", "plays"), "plays", "song_id", k).select(
        F.col("rank").cast("int"), "song_id", "plays"
    )


TOP_SONGS_AFTER_CLEANING_SQL = f"""
WITH v AS (SELECT song_id, {COUNT_SQL} AS n FROM listen_triplets),
p AS (SELECT song_id, CAST(sum(n) AS BIGINT) AS plays FROM v
      WHERE n IS NOT NULL AND song_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM sid_mismatches m WHERE {SONG_CUT_SQL} = v.song_id)
      GROUP BY song_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id, plays
FROM p ORDER BY plays DESC, song_id LIMIT 10
"""


def top_songs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most played songs in the raw reports (no cleaning)."""
    totals = listening.song_totals(_typed(spark, data_dir)).select("song_id", "plays")
    return listening.top_by(totals, "plays", "song_id", k).select(F.col("rank").cast("int"), "song_id", "plays")


_SONG_TOTALS_SQL = f"""
SELECT song_id, CAST(coalesce(sum({COUNT_SQL}), 0) AS BIGINT) AS plays, count(*) AS rows
FROM listen_triplets WHERE song_id IS NOT NULL GROUP BY song_id
"""
_USER_TOTALS_SQL = f"""
SELECT user_id, CAST(coalesce(sum({COUNT_SQL}), 0) AS BIGINT) AS plays, count(*) AS rows
FROM listen_triplets GROUP BY user_id
"""

TOP_SONGS_SQL = f"""
WITH p AS ({_SONG_TOTALS_SQL})
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id, plays
FROM p ORDER BY plays DESC, song_id LIMIT 10
"""


def least_played_songs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k songs with the fewest total plays."""
    totals = listening.song_totals(_typed(spark, data_dir)).select("song_id", "plays")
    return listening.top_by(totals, "plays", "song_id", k, descending=False).select(
        F.col("rank").cast("int"), "song_id", "plays"
    )


LEAST_PLAYED_SONGS_SQL = f"""
WITH p AS ({_SONG_TOTALS_SQL})
SELECT CAST(row_number() OVER (ORDER BY plays, song_id) AS INTEGER) AS rank, song_id, plays
FROM p ORDER BY plays, song_id LIMIT 10
"""


def least_active_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k users with the fewest total plays."""
    totals = listening.user_totals(_typed(spark, data_dir)).select("user_id", "plays")
    return listening.top_by(totals, "plays", "user_id", k, descending=False).select(
        F.col("rank").cast("int"), "user_id", "plays"
    )


LEAST_ACTIVE_USERS_SQL = f"""
WITH p AS ({_USER_TOTALS_SQL})
SELECT CAST(row_number() OVER (ORDER BY plays, user_id) AS INTEGER) AS rank, user_id, plays
FROM p ORDER BY plays, user_id LIMIT 10
"""


def song_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total plays and rows per song."""
    return listening.song_totals(_typed(spark, data_dir))


SONG_PLAY_TOTALS_SQL = _SONG_TOTALS_SQL


def user_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total plays and rows per user."""
    return listening.user_totals(_typed(spark, data_dir))


USER_PLAY_TOTALS_SQL = _USER_TOTALS_SQL


def user_play_totals_above_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total plays and rows per user over rows with more than five plays."""
    return listening.user_totals(cleaning.plays_above(Tables(spark, data_dir).triplets, 5))


USER_PLAY_TOTALS_ABOVE_5_SQL = f"""
WITH v AS (SELECT user_id, {COUNT_SQL} AS n FROM listen_triplets)
SELECT user_id, CAST(sum(n) AS BIGINT) AS plays, count(*) AS rows FROM v WHERE n > 5 GROUP BY user_id
"""


def distinct_users_and_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and songs (a null song counts as one value)."""
    return listening.distinct_counts(Tables(spark, data_dir).triplets, {"users": "user_id", "songs": "song_id"})


DISTINCT_USERS_AND_SONGS_SQL = """
SELECT count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS users,
       count(DISTINCT song_id) + max(CASE WHEN song_id IS NULL THEN 1 ELSE 0 END) AS songs
FROM listen_triplets
"""


def songs_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null songs per user."""
    return listening.songs_per_user(Tables(spark, data_dir).triplets)


SONGS_PER_USER_SQL = "SELECT user_id, count(DISTINCT song_id) AS songs FROM listen_triplets GROUP BY user_id"


def most_active_user(triplets: DataFrame) -> str | None:
    """The user with the most report rows, ties by user_id ascending."""
    counts = triplets.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("user_id").asc()).limit(1).collect()
    return top[0]["user_id"] if top else None


def songs_of_user(spark: SparkSession, data_dir: str, user: str | None = None) -> DataFrame:
    """Distinct non-null songs of one user (default: the user with most rows).

    The user becomes a literal filter, so it is pushed into the Parquet scan.
    """
    triplets = Tables(spark, data_dir).triplets
    if user is None:
        user = most_active_user(triplets)
    songs = filter_equal(triplets, user_id=user).agg(F.count_distinct("song_id").alias("songs"))
    return songs.select(F.lit(user).cast("string").alias("user_id"), "songs")


SONGS_OF_USER_SQL = """
WITH u AS (SELECT user_id FROM listen_triplets GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT u.user_id, (SELECT count(DISTINCT song_id) FROM listen_triplets t WHERE t.user_id = u.user_id) AS songs
FROM u
"""


def broadest_listeners(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most distinct songs."""
    per_user = listening.songs_per_user(Tables(spark, data_dir).triplets)
    return listening.top_by(per_user, "songs", "user_id", k).select(F.col("rank").cast("int"), "user_id", "songs")


BROADEST_LISTENERS_SQL = """
WITH p AS (SELECT user_id, count(DISTINCT song_id) AS songs FROM listen_triplets GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY songs DESC, user_id) AS INTEGER) AS rank, user_id, songs
FROM p ORDER BY songs DESC, user_id LIMIT 10
"""


def _single_reports(spark: SparkSession, data_dir: str, k: int, largest: bool, min_count: int) -> DataFrame:
    typed = _typed(spark, data_dir).where(F.col("play_count") >= min_count)
    first = F.col("play_count").desc() if largest else F.col("play_count").asc()
    order = [first, F.col("user_id").asc_nulls_first(), F.col("song_id").asc_nulls_first(), F.col("logged_at").asc_nulls_first()]
    return ranked_top(typed, order, k).select(
        F.col("rank").cast("int"), "user_id", "song_id", "play_count", "logged_at"
    )


def largest_play_counts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k single reports with the largest counts."""
    return _single_reports(spark, data_dir, k, largest=True, min_count=0)


LARGEST_PLAY_COUNTS_SQL = f"""
WITH v AS (SELECT user_id, song_id, {COUNT_SQL} AS play_count, logged_at FROM listen_triplets)
SELECT CAST(row_number() OVER (ORDER BY play_count DESC, user_id NULLS FIRST, song_id NULLS FIRST, logged_at NULLS FIRST) AS INTEGER) AS rank,
       user_id, song_id, play_count, logged_at
FROM v WHERE play_count IS NOT NULL
ORDER BY play_count DESC, user_id NULLS FIRST, song_id NULLS FIRST, logged_at NULLS FIRST LIMIT 10
"""


def smallest_play_counts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k single reports with the smallest counts of at least 1."""
    return _single_reports(spark, data_dir, k, largest=False, min_count=1)


SMALLEST_PLAY_COUNTS_SQL = f"""
WITH v AS (SELECT user_id, song_id, {COUNT_SQL} AS play_count, logged_at FROM listen_triplets)
SELECT CAST(row_number() OVER (ORDER BY play_count, user_id NULLS FIRST, song_id NULLS FIRST, logged_at NULLS FIRST) AS INTEGER) AS rank,
       user_id, song_id, play_count, logged_at
FROM v WHERE play_count >= 1
ORDER BY play_count, user_id NULLS FIRST, song_id NULLS FIRST, logged_at NULLS FIRST LIMIT 10
"""


def popularity_distribution(spark: SparkSession, data_dir: str, bin_width: int = 100) -> DataFrame:
    """Songs per band of total plays."""
    totals = listening.song_totals(_typed(spark, data_dir))
    return listening.band_histogram(totals, "plays", bin_width, "songs")


POPULARITY_DISTRIBUTION_SQL = f"""
WITH p AS ({_SONG_TOTALS_SQL})
SELECT CAST(floor(plays / 100) AS BIGINT) AS band, CAST(floor(plays / 100) * 100 AS BIGINT) AS low, count(*) AS songs
FROM p GROUP BY 1, 2
"""


def user_activity_distribution(spark: SparkSession, data_dir: str, bin_width: int = 100) -> DataFrame:
    """Users per band of total plays."""
    totals = listening.user_totals(_typed(spark, data_dir))
    return listening.band_histogram(totals, "plays", bin_width, "users")


USER_ACTIVITY_DISTRIBUTION_SQL = f"""
WITH p AS ({_USER_TOTALS_SQL})
SELECT CAST(floor(plays / 100) AS BIGINT) AS band, CAST(floor(plays / 100) * 100 AS BIGINT) AS low, count(*) AS users
FROM p GROUP BY 1, 2
"""


def preview_triplets(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n reports in a repeatable order, numbered by pos."""
    order = [F.col(c).asc_nulls_first() for c in ("user_id", "song_id", "play_count", "logged_at")]
    return ranked_top(Tables(spark, data_dir).triplets, order, n, rank_col="pos").select(
        F.col("pos").cast("int"), "user_id", "song_id", "play_count", "logged_at"
    )


PREVIEW_TRIPLETS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY user_id NULLS FIRST, song_id NULLS FIRST, play_count NULLS FIRST, logged_at NULLS FIRST) AS INTEGER) AS pos,
       user_id, song_id, play_count, logged_at
FROM listen_triplets
ORDER BY user_id NULLS FIRST, song_id NULLS FIRST, play_count NULLS FIRST, logged_at NULLS FIRST LIMIT 10
"""


def daily_song_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid plays and rows per song and UTC day of report."""
    plays = cleaning.valid_plays(Tables(spark, data_dir).triplets).where(F.col("song_id").isNotNull())
    return plays.groupBy("song_id", utc_day().alias("day")).agg(
        F.sum("play_count").cast("bigint").alias("plays"), F.count(F.lit(1)).alias("rows")
    )


DAILY_SONG_PLAYS_SQL = f"""
WITH v AS (SELECT song_id, {COUNT_SQL} AS n, logged_at FROM listen_triplets)
SELECT song_id, CAST(timezone('UTC', logged_at) AS DATE) AS day, CAST(sum(n) AS BIGINT) AS plays, count(*) AS rows
FROM v WHERE n >= 1 AND song_id IS NOT NULL GROUP BY 1, 2
"""


def listening_profile_frame(triplets: DataFrame) -> DataFrame:
    """One row: rows, users, songs, min_user_plays, min_song_plays, max_user_songs.

    Two aggregations cover all six figures: one per user (rows, plays,
    distinct songs) and one per song (plays).  A null key forms its own group,
    so counting groups counts null as one value.
    """
    typed = cleaning.typed_triplets(triplets)
    per_user = typed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("play_count"), F.lit(0)).alias("plays"),
        F.count_distinct("song_id").alias("songs"),
    )
    user_stats = per_user.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("users"),
        F.min("plays").alias("min_user_plays"),
        F.max("songs").alias("max_user_songs"),
    )
    per_song = typed.groupBy("song_id").agg(F.coalesce(F.sum("play_count"), F.lit(0)).alias("plays"))
    song_stats = per_song.agg(
        F.count(F.lit(1)).alias("songs"),
        F.min(F.when(F.col("song_id").isNotNull(), F.col("plays"))).alias("min_song_plays"),
    )
    combined = listening.combine_rows([user_stats, song_stats])
    return combined.select("rows", "users", "songs", "min_user_plays", "min_song_plays", "max_user_songs")


def listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw reports and export them as a headerless CSV folder.

    The export goes to a fresh folder under the scratch root and never
    overwrites; the profile row is returned.
    """
    triplets = Tables(spark, data_dir).triplets
    write_delimited(triplets, new_scratch_dir(spark, "listen_triplets_csv"), mode="errorifexists")
    return listening_profile_frame(triplets)


LISTENING_PROFILE_SQL = f"""
WITH u AS ({_USER_TOTALS_SQL}), s AS ({_SONG_TOTALS_SQL}),
d AS (SELECT user_id, count(DISTINCT song_id) AS songs FROM listen_triplets GROUP BY user_id)
SELECT (SELECT count(*) FROM listen_triplets) AS rows,
       (SELECT count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) FROM listen_triplets) AS users,
       (SELECT count(DISTINCT song_id) + max(CASE WHEN song_id IS NULL THEN 1 ELSE 0 END) FROM listen_triplets) AS songs,
       (SELECT min(plays) FROM u) AS min_user_plays,
       (SELECT min(plays) FROM s) AS min_song_plays,
       (SELECT max(songs) FROM d) AS max_user_songs
"""


def approx_distinct_users_and_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct users and non-null songs (1% error)."""
    return listening.approx_distinct_counts(Tables(spark, data_dir).triplets, {"users": "user_id", "songs": "song_id"})


def approx_song_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99 and 0.999 of per-song total plays."""
    totals = listening.song_totals(_typed(spark, data_dir))
    q = listening.approx_quantiles(totals, "plays", [0.5, 0.9, 0.99, 0.999])
    return q.select(F.col("q").cast("double"), F.col("plays").cast("bigint"))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs holding more than a thousandth of all plays, with estimated plays."""
    from playlens.operators.sketches import heavy_hitters

    plays = _typed(spark, data_dir).select("song_id", "play_count")
    return heavy_hitters(plays, "song_id", "play_count", report_share=0.00075, error_share=0.00025).withColumnRenamed(
        "estimate", "plays"
    )


def approx_heavy_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding more than a thousandth of all plays, with estimated plays.

    Flags shared or automated accounts: every user above 0.1% of all valid
    plays is reported, none below 0.05%, and estimates are within 0.05% of
    all plays.
    """
    from playlens.operators.sketches import heavy_hitters

    plays = _typed(spark, data_dir).select("user_id", "play_count")
    return heavy_hitters(plays, "user_id", "play_count", report_share=0.00075, error_share=0.00025).withColumnRenamed(
        "estimate", "plays"
    )


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most played songs of every week, with previous rank, best rank and weeks listed."""
    t = Tables(spark, data_dir)
    return weekly_chart(cleaning.clean_plays(t.triplets, t.mismatches))


WEEKLY_SONG_CHART_SQL = f"""
WITH v AS (SELECT song_id, {COUNT_SQL} AS n, CAST(date_trunc('week', timezone('UTC', logged_at)) AS DATE) AS week FROM listen_triplets),
w AS (SELECT week, song_id, CAST(sum(n) AS BIGINT) AS plays FROM v WHERE n >= 1 AND song_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM sid_mismatches m WHERE {SONG_CUT_SQL} = v.song_id) GROUP BY 1, 2),
c AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY plays DESC, song_id) AS rank FROM w QUALIFY rank <= 100)
SELECT week, CAST(rank AS INTEGER) AS rank, song_id, plays,
       (SELECT CAST(p.rank AS INTEGER) FROM c p WHERE p.song_id = c.song_id AND p.week = c.week - 7) AS previous_rank,
       CAST(min(rank) OVER h AS INTEGER) AS peak_rank, count(*) OVER h AS weeks_on_chart
FROM c WINDOW h AS (PARTITION BY song_id ORDER BY week)
"""


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many users listened in the last day, week and four weeks, for every date."""
    path = new_scratch_dir(spark, "daily_listeners")
    reach.add_daily_listeners(Tables(spark, data_dir).triplets, path)
    return reach.recent_listeners(spark, path)
