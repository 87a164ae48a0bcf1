"""Ordering at scale: top-k with ranks and running totals over a global order.

A window ordered over a whole table runs in a single task.  `preceding_sums`
instead splits the global order into contiguous key ranges with a range
repartition, checkpoints that assignment, sums each range, turns the small
per-range table into offsets, and adds to each row its running sum inside its
range.  No task ever holds more than one range, and only per-range totals are
combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.session import scratch_root


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def ranked_top(df: DataFrame, order: Sequence[str | Column], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first k rows in `order`, numbered 1..k in `rank_col`.

    `orderBy(...).limit(k)` plans as a per-partition top-k merged on one task
    (TakeOrderedAndProject), so no full sort happens; the numbering then
    runs over at most k rows.
    """
    order_cols = _cols(order)
    top = df.orderBy(*order_cols).limit(k)
    numbered = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))
    return numbered.select(rank_col, *[c for c in top.columns])


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def preceding_sums(
    df: DataFrame,
    order: Sequence[str],
    sums: Sequence[str],
    groups: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Add `before_<c>`: the sum of column c over rows strictly earlier in order.

    Rows are ordered by `order` within each combination of `groups`; the
    (groups, order) values must be unique per row, so aggregate ties first.
    The work is spread over `ranges` contiguous key ranges (default: the
    shuffle partition count).
    """
    n = ranges or _partitions(df)
    ranged = df.repartitionByRange(n, *groups, *order).withColumn("_range", F.spark_partition_id())
    # Both the per-range totals and the in-range sums must see the same range
    # of every row.  Range bounds are sampled when a range shuffle runs, so the
    # assignment is materialised once (a reliable checkpoint on shared
    # storage) instead of being recomputed by each branch.
    scratch_root(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    keys = [*groups, "_range"]
    totals = ranged.groupBy(*keys).agg(*[F.sum(c).alias(f"_total_{c}") for c in sums])
    earlier_ranges = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        *[F.coalesce(F.sum(f"_total_{c}").over(earlier_ranges), F.lit(0)).alias(f"_offset_{c}") for c in sums],
    )
    earlier_rows = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.select(
        "*", *[F.coalesce(F.sum(c).over(earlier_rows), F.lit(0)).alias(f"_within_{c}") for c in sums]
    )
    # One offsets row per (group, range): its size is bounded by `ranges`.
    joined = within.join(F.broadcast(offsets), keys)
    return joined.select(
        *df.columns,
        *[(F.col(f"_offset_{c}") + F.col(f"_within_{c}")).alias(f"before_{c}") for c in sums],
    )


def dense_index(keys: DataFrame, key: str, index_col: str = "index", ranges: int | None = None) -> DataFrame:
    """Number the distinct values of `key` 0, 1, 2, ... in ascending order.

    The numbering is a function of the key set alone, so it does not depend
    on partitioning, and it is computed without collecting keys anywhere.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_one", F.lit(1).cast("bigint"))
    numbered = preceding_sums(distinct, [key], ["_one"], ranges=ranges)
    return numbered.select(key, F.col("before__one").alias(index_col))
