"""Weekly charts: the most played songs of each week, with their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.dates import utc_day


def weekly_chart(plays: DataFrame, size: int = 100) -> DataFrame:
    """The `size` most played songs of every UTC week, which starts on Monday.

    `plays` has song_id, play_count and logged_at.  Plays are summed inside each task before
    the shuffle, and only charted songs take part in the history.  Ties go to the smaller
    song ID.  previous_rank is null unless the song was in the chart of the week before.
    """
    week = F.trunc(utc_day("logged_at"), "week")
    totals = plays.where(F.col("song_id").isNotNull()).groupBy(week.alias("week"), "song_id").agg(F.sum("play_count").alias("plays"))
    order = Window.partitionBy("week").orderBy(F.desc("plays"), "song_id")
    chart = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    history = Window.partitionBy("song_id").orderBy("week")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_week = F.lag("week").over(history) == F.date_sub("week", 7)
    return chart.select(
        "week", "rank", "song_id", "plays",
        F.when(last_week, F.lag("rank").over(history)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("peak_rank"),
        F.count("*").over(so_far).alias("weeks_on_chart"),
    )
