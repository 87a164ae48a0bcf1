"""Inventories of the input datasets: records and bytes per dataset."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.operators.tables import row_counts


def _reader_format(path: str) -> str:
    return "parquet" if path.rstrip("/").endswith(".parquet") else "text"


def dataset_line_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Records per dataset (rows of Parquet tables, lines of text files).

    Every dataset is counted by the executors: Parquet counts come from file
    footers, text counts include a last line without a newline and gzip parts.
    """
    return row_counts({name: spark.read.format(_reader_format(path)).load(path) for name, path in paths.items()})


def dataset_sizes(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Non-empty files and stored bytes per dataset, ranked smallest first.

    Uses the binaryFile source without selecting `content`, so only file
    listings and lengths are read, never the data itself.
    """
    listings = [
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(F.lit(name).alias("dataset"), "length")
        for name, path in paths.items()
    ]
    files = reduce(DataFrame.unionByName, listings).where(F.col("length") > 0)
    sizes = files.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")
    )
    # Datasets whose files are all empty still get a row.
    names = spark.createDataFrame([(n,) for n in paths], "dataset string")
    sizes = names.join(sizes, "dataset", "left").select(
        "dataset",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
    )
    order = Window.orderBy(F.col("bytes").asc(), F.col("dataset").asc())
    return sizes.withColumn("rank", F.row_number().over(order))
