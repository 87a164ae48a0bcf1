"""Steps that the corpus operators share: stored tables, safe joins and batch maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlens.session import new_scratch_dir
from playlens.sources.tables import table_path

# Rows that one call of a batch function gets at most.
BATCH_ROWS = 512
MEMBER_BITS = 1 << 26


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows once to the shared scratch folder and read them from there.

    Later steps start from the written table, so a lost executor costs the
    repetition of single tasks only, and values that depend on the partition
    of a row stay what they were.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hot_join(rows: DataFrame, facts: DataFrame, key: str, spread_by: str, how: str = "inner") -> DataFrame:
    """Join each row with the one fact of its key, however many rows share a key.

    `facts` has one row for each key, `how` is inner or left, and the values of
    `spread_by` differ between the rows of a key.  The rows of a key are dealt
    to as many parts as there are shuffle partitions.  A fact is copied once for
    each part that holds its key, which are as many copies at most.  `rows` is
    read twice, so store it first if it is costly to make.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    copies = dealt.select(key, "_part").distinct().join(facts, key)
    return dealt.join(copies, [key, "_part"], how).drop("_part")


def likely_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key is among the keys, and a few others.

    A join that follows then moves little of a wide table.  The keys are hashed to a
    bitmap of MEMBER_BITS bits, 8 MB for any number of keys.  With many more keys than
    that holds, more rows pass, and none is ever lost.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MEMBER_BITS))
    set_bits = keys.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(MEMBER_BITS // 64, dtype=np.int64)
    bitmap[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def member(places: pa.Array) -> np.ndarray:
        at = places.to_numpy(zero_copy_only=False)
        return (shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1

    return filter_batches(rows.withColumn("_place", place), member, "_place").drop("_place")


def filter_batches(df: DataFrame, test: Callable[[pa.Array], Sequence], column: str) -> DataFrame:
    """The rows for which `test` holds, given the values of one column in batches."""
    place = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                yield part.filter(pa.array(test(part.column(place)), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def map_batches(df: DataFrame, compute: Callable[..., Sequence], result: str) -> DataFrame:
    """Compute new rows from batches of rows with Python, in Arrow batches.

    `compute` gets one list for each column of `df` and returns one list or
    array for each column of `result`.
    """
    target = StructType.fromDDL(result)
    arrow = to_arrow_schema(target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                made = compute(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, type=field.type) for values, field in zip(made, arrow)], schema=arrow
                )

    return df.mapInArrow(run, target)
