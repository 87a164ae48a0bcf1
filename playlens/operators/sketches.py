"""Bounded-memory heavy hitters over weighted keys.

Each partition keeps a weighted Misra-Gries summary of at most k counters:
exact partial sums are folded in batch by batch, and whenever the summary
outgrows a few times k, the (k+1)-th largest counter is subtracted from all
counters and the non-positive ones are dropped.  Every reduction removes at
least (k+1) times what it subtracts from any single key, so a key is
underestimated by at most P_i / (k+1) on a partition of total weight P_i.
Summing the per-partition summaries (a mergeable summary) gives estimates
within P / (k+1) of the true totals, never above them.  Only k counters per
partition are shuffled, whatever the data size or skew.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.session import scratch_root

# The per-partition summarizer runs in Python workers.  Shipping this module's
# functions by value means workers need only pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reduce(counters: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction to at most k counters."""
    if len(counters) <= k:
        return counters
    threshold = counters.nlargest(k + 1).iloc[-1]
    reduced = counters - threshold
    return reduced[reduced > 0]


def _summarizer(key: str, weight: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            w = pdf[weight].fillna(0).astype("int64")
            total += int(w.sum())
            keyed = pd.DataFrame({"k": pdf[key], "w": w}).dropna(subset=["k"])
            counters = counters.add(keyed.groupby("k")["w"].sum(), fill_value=0).astype("int64")
            if len(counters) > 4 * k:
                counters = _reduce(counters, k)
        counters = _reduce(counters, k)
        out = pd.DataFrame({"key": counters.index.astype(object), "estimate": counters.values.astype("int64")})
        # The partition's total weight travels as a row with a null key.
        yield pd.concat([out, pd.DataFrame({"key": [None], "estimate": [total]})], ignore_index=True)

    return summarize


def heavy_hitters(
    df: DataFrame,
    key: str,
    weight: str,
    report_share: float = 0.00075,
    error_share: float = 0.00025,
) -> DataFrame:
    """Keys whose estimated weight reaches `report_share` of the total weight.

    Estimates are within `error_share` x total of the truth.  Rows with a
    null key count towards the total but are never reported.  With the
    defaults every key above 0.1% of the total is reported and none below
    0.05% is.  Columns: <key>, estimate.
    """
    k = math.ceil(1.0 / error_share)
    summaries = df.select(F.col(key).cast("string").alias(key), F.col(weight).cast("bigint").alias(weight)).mapInPandas(
        _summarizer(key, weight, k), "key string, estimate bigint"
    )
    merged = summaries.groupBy("key").agg(F.sum("estimate").alias("estimate"))
    # The merged summary holds at most k rows per input partition; cut its
    # lineage so the single pass over the input is not repeated.
    scratch_root(df.sparkSession)
    merged = merged.checkpoint(eager=True)
    total = merged.where(F.col("key").isNull()).select("estimate").first()
    total_weight = int(total[0]) if total and total[0] is not None else 0
    return merged.where(
        F.col("key").isNotNull() & (F.col("estimate") >= F.lit(report_share * total_weight))
    ).select(F.col("key").alias(key), F.col("estimate").cast("bigint").alias("estimate"))
