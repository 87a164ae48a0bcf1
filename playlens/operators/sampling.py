"""Repeatable sampling, rebalancing and splitting.

Every random decision is a fixed hash of a key (see functions.hashing), so the
same input and seed give the same rows however the data is partitioned,
retried or re-read; Spark's sample/randomSplit do not have that property.
Bootstrap draws number the distinct rows with `preceding_sums` and join the
draws to those numbers, so nothing is collected on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.hashing import unit_hash
from playlens.operators.ordering import preceding_sums
from playlens.operators.tables import filter_equal, union_all


def with_split(df: DataFrame, key: Column, seed: str | int, train_share: float, out: str = "split") -> DataFrame:
    """Add 'train' when u(seed, key) < train_share, else 'test'.

    Rows sharing a key always fall on the same side.
    """
    u = unit_hash(seed, key)
    return df.withColumn(out, F.when(u < F.lit(train_share), F.lit("train")).otherwise(F.lit("test")))


def split(df: DataFrame, key: Column, seed: str | int, train_share: float) -> tuple[DataFrame, DataFrame]:
    """(train, test): disjoint, complete and independent of partitioning."""
    u = unit_hash(seed, key)
    return df.where(u < F.lit(train_share)), df.where(~(u < F.lit(train_share)))


def stratified_sample(df: DataFrame, label: str, fractions: dict, key: Column, seed: str | int) -> DataFrame:
    """Keep a row of class c when u(seed, key) < fractions[c]; other classes drop."""
    u = unit_hash(seed, key)
    keep = F.lit(False)
    for value, fraction in fractions.items():
        keep = keep | ((F.col(label) == F.lit(value)) & (u < F.lit(float(fraction))))
    return df.where(keep)


def bootstrap_sample(df: DataFrame, n: int, seed: int = 123, draw_col: str = "draw", chunk_rows: int = 100_000) -> DataFrame:
    """Exactly n rows drawn uniformly with replacement; column `draw` = 0..n-1.

    Identical rows are grouped and the groups numbered in a fixed order, so
    every input row owns one integer ("slot") in [0, m).  Draw d picks the
    row owning hash(seed, d) mod m; the join of draws to owners is an
    equi-join on the slot, spread evenly over tasks.  A group with many
    copies is cut into chunks of at most `chunk_rows` slots, and the chunks
    are spread over tasks before their slots are listed, so no task lists
    more than its share even when one row repeats a third of the table.
    """
    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    groups = groups.withColumn("_order", F.xxhash64(*cols))
    numbered = preceding_sums(groups, ["_order", *cols], ["_copies"])
    total = numbered.agg(F.sum("_copies")).first()[0] or 0
    if total == 0 or n <= 0:
        return df.sparkSession.createDataFrame([], df.select(F.lit(0).cast("bigint").alias(draw_col), *cols).schema)
    first, copies = F.col("before__copies"), F.col("_copies")
    chunks = numbered.select(
        *cols, first.alias("_first"), copies,
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((copies - 1) / F.lit(chunk_rows)).cast("bigint"))).alias("_chunk"),
    )
    start = F.col("_first") + F.col("_chunk") * F.lit(chunk_rows)
    end = F.least(F.col("_first") + F.col("_copies"), start + F.lit(chunk_rows)) - 1
    owners = (
        chunks.select(*cols, start.alias("_start"), end.alias("_end"))
        .repartition("_start")
        .select(*cols, F.explode(F.sequence("_start", "_end")).alias("_slot"))
    )
    draws = df.sparkSession.range(n).select(
        F.col("id").alias(draw_col),
        F.pmod(F.xxhash64(F.lit(int(seed)), F.col("id")), F.lit(int(total))).alias("_slot"),
    )
    return draws.join(owners, "_slot").select(draw_col, *cols)


def class_sizes(df: DataFrame, label: str) -> dict:
    """Rows per class; the class table is tiny and collected."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def oversample_minority(df: DataFrame, label: str = "label", seed: int = 123) -> DataFrame:
    """Every majority row once plus as many minority draws (with replacement).

    The majority is the class with more rows; on a tie, the smaller label.
    """
    sizes = class_sizes(df, label)
    if len(sizes) < 2:
        return df
    ordered = sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0]))
    majority, majority_rows = ordered[0]
    minority = ordered[1][0]
    drawn = bootstrap_sample(df.where(F.col(label) == F.lit(minority)), majority_rows, seed).drop("draw")
    return union_all(filter_equal(df, **{label: majority}), drawn)


def split_then_rebalance(
    df: DataFrame, key: Column, split_seed: str | int = 5, train_share: float = 0.75, label: str = "label", seed: int = 123
) -> DataFrame:
    """Split first, then oversample the minority in the training part only."""
    labelled = with_split(df, key, split_seed, train_share)
    train = labelled.where(F.col("split") == "train").drop("split")
    test = labelled.where(F.col("split") == "test")
    return oversample_minority(train, label, seed).withColumn("split", F.lit("train")).unionByName(test)
