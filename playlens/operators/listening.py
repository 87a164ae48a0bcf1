"""Listening statistics over play-count reports.

All per-user and per-song totals are hash aggregations with map-side partial
aggregation, so a hot account or a hugely popular song is pre-combined inside
each task before anything is shuffled.  Distinct counts plan as a two-level
aggregation: rows are first de-duplicated on (key, value), which spreads a hot
key's values over many tasks, and only then counted per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.ordering import ranked_top


def item_totals(typed: DataFrame, key: str, count_col: str = "play_count") -> DataFrame:
    """Per non-null key: plays = sum of counts (invalid counts add 0), rows."""
    return (
        typed.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.coalesce(F.sum(count_col), F.lit(0)).cast("bigint").alias("plays"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def song_totals(typed: DataFrame) -> DataFrame:
    return item_totals(typed, "song_id")


def user_totals(typed: DataFrame) -> DataFrame:
    return item_totals(typed, "user_id")


def distinct_per_key(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Per key: number of distinct non-null values (0 when all are null)."""
    return df.groupBy(key).agg(F.count_distinct(value).alias(out))


def songs_per_user(triplets: DataFrame) -> DataFrame:
    return distinct_per_key(triplets, "user_id", "song_id", "songs")


def distinct_counts(df: DataFrame, cols: dict[str, str], null_is_value: bool = True) -> DataFrame:
    """One row: the exact number of distinct values of each column.

    With `null_is_value`, a null counts as one more value when present.
    """
    aggs = []
    for out, c in cols.items():
        n = F.count_distinct(c)
        if null_is_value:
            n = n + F.max(F.col(c).isNull().cast("int"))
        aggs.append(F.coalesce(n, F.lit(0)).cast("bigint").alias(out))
    return df.agg(*aggs)


def approx_distinct_counts(df: DataFrame, cols: dict[str, str], rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimates of distinct non-null values.

    Each task builds a fixed-size sketch and the sketches are merged, so the
    memory does not grow with the data; with rsd=0.01 the relative standard
    error is 1%.  The estimate depends only on the set of values.
    """
    return df.agg(*[F.approx_count_distinct(c, rsd).cast("bigint").alias(out) for out, c in cols.items()])


def top_by(df: DataFrame, by: str, key: str, k: int = 10, descending: bool = True) -> DataFrame:
    """Top-k rows by `by` (largest first unless `descending` is False), ties by key."""
    first = F.col(by).desc() if descending else F.col(by).asc()
    return ranked_top(df, [first, F.col(key).asc()], k)


def band_histogram(totals: DataFrame, value: str, bin_width: int, counted: str) -> DataFrame:
    """Rows per band of `value`: band = floor(value / bin_width), low, count.

    Whole-number division keeps the band of very large totals exact; values are not negative.
    """
    band = F.expr(f"{value} div {int(bin_width)}")
    return (
        totals.groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias(counted))
        .select("band", (F.col("band") * F.lit(bin_width)).cast("bigint").alias("low"), counted)
    )


def approx_quantiles(totals: DataFrame, value: str, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of `value`, one row per q: (q, value).

    percentile_approx keeps a bounded sketch per task; its rank error is at
    most N / accuracy.  The returned values never decrease with q.
    """
    est = totals.agg(F.percentile_approx(value, qs, accuracy).alias("_values"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("v"))
    return est.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.q").alias("q"), F.col("_p.v").alias(value)
    )


def combine_rows(frames: list[DataFrame]) -> DataFrame:
    """Combine single-row DataFrames of bigint-compatible columns into one row.

    Each frame's row is unpivoted to (name, value) pairs, the pairs are
    stacked, and one small aggregation folds them back into columns; no
    single-row tables are joined together.
    """
    names = [c for f in frames for c in f.columns]
    pairs = [
        f.selectExpr(
            f"stack({len(f.columns)}, "
            + ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in f.columns)
            + ") AS (_name, _value)"
        )
        for f in frames
    ]
    stacked = reduce(DataFrame.unionByName, pairs)
    return stacked.agg(*[F.max(F.when(F.col("_name") == n, F.col("_value"))).alias(n) for n in names])
