"""Tables kept up to date by streams, as plain Parquet folders.

A stream adds the rows that a micro-batch changed to `<path>/batch=<number>`.  Nothing that is
written is changed later.  Readers combine all updates of a key with an aggregation that a
repeated row can't affect: the totals of the latest batch, or the latest report.  So a batch
that was cut off, or was written twice after a restart, does no harm.

A long list of updates can be summed up in a snapshot, a folder of its own.  Readers that are
given it read only the batches since.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# From all updates, with their `batch`, to the current rows.
Combine = Callable[[DataFrame], DataFrame]


def add_updates(rows: DataFrame, path: str, batch: int) -> None:
    rows.write.mode("append").parquet(f"{path}/batch={batch}")


def create_updates(spark: SparkSession, path: str, schema: StructType) -> None:
    """Make sure that the folder can be read, also before the first batch."""
    add_updates(spark.createDataFrame([], schema), path, -1)


def read_updates(spark: SparkSession, path: str, schema: StructType, snapshot: str | None = None) -> DataFrame:
    """All updates with their `batch`, or the snapshot and the updates since."""
    numbered = StructType([*schema.fields, StructField("batch", LongType())])
    updates = spark.read.schema(numbered).parquet(path)
    if snapshot is None:
        return updates
    base = spark.read.schema(numbered).parquet(snapshot)
    last = base.agg(F.max("batch")).first()[0]
    return updates if last is None else base.union(updates.where(F.col("batch") > last))


def write_snapshot(updates: DataFrame, combine: Combine, path: str) -> None:
    """Write the current rows to a new folder, for `read_updates` to start from.

    The newest batch may still be in the making, so readers will read it again.
    """
    last = updates.agg(F.max("batch")).first()[0]
    combine(updates).withColumn("batch", F.lit(-1 if last is None else last - 1).cast("long")).write.parquet(path)


def latest_batch(keys: Sequence[str]) -> Combine:
    """Per key, the values that the latest batch gave it."""

    def combine(updates: DataFrame) -> DataFrame:
        values = [c for c in updates.columns if c not in (*keys, "batch")]
        latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
        return latest.select(*keys, *(F.col("latest")[c].alias(c) for c in values))

    return combine
