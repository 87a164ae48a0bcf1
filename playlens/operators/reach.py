"""Distinct listeners of any range of dates, from small daily summaries.

Distinct counts can't be added up: who listens on two days counts once for both.  A
HyperLogLog sketch of a day's listeners can be merged with those of other days, and has the
same size for ten listeners as for a billion.  So the reports are read once, and every later
question reads the stored sketches only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.dates import utc_day

# 2^14 registers, 16 KB at most: a standard error of about 0.7 %.
REGISTERS_LOG2 = 14
SUMMARY = "day date, listeners binary"


def add_daily_listeners(reports: DataFrame, path: str) -> None:
    """Append one summary for each UTC date of the reports to the stored ones.

    Later reports of a date add a further summary, and readers merge them.  Adding the same
    reports again changes no estimate.
    """
    daily = reports.groupBy(utc_day("logged_at").alias("day")).agg(F.hll_sketch_agg("user_id", REGISTERS_LOG2).alias("listeners"))
    daily.write.mode("append").parquet(path)


def listeners_between(spark: SparkSession, path: str, first: str, last: str) -> int:
    """About how many different users listened from one date to another, both included."""
    days = spark.read.schema(SUMMARY).parquet(path).where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("listeners"))).first()[0] or 0


def recent_listeners(spark: SparkSession, path: str, lengths: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """For each stored date, the listeners of the last days up to it: last_day, days, listeners."""
    stored = spark.read.schema(SUMMARY).parquet(path).groupBy("day").agg(F.hll_union_agg("listeners").alias("listeners"))
    ranges = F.explode(F.array(*(F.lit(days) for days in lengths)))
    # A date counts for every range that ends on it or up to `days` - 1 dates later.
    reached = stored.select("day", "listeners", ranges.alias("days")).select(
        F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))).alias("last_day"), "days", "listeners"
    )
    merged = reached.groupBy("last_day", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("listeners"))
    return merged.join(stored.select(F.col("day").alias("last_day")), "last_day", "left_semi").select("last_day", "days", "listeners")
