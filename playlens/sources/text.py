"""Text sources and sinks: raw lines and headerless delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Delimited text is written and read without trimming, so values with
# surrounding spaces survive a round trip unchanged.
# A quote inside a value is doubled, so backslashes have no special meaning.
_VERBATIM = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
# Writers put a null as an empty unquoted field and an empty string as "".
# Readers get the null back from the unquoted field; naming a null marker that
# never occurs (NUL) keeps "" from being read as null too.
_READ = {**_VERBATIM, "nullValue": "\u0000"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, column `value`; gzip parts are decompressed."""
    return spark.read.text(path)


# ISO 8601 with microseconds and the offset from UTC.
TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, sep: str = ",", line_breaks: bool = False
) -> DataFrame:
    """Headerless CSV or TSV under a declared schema (no inference scan).

    With `line_breaks`, quoted values may hold line breaks.  Each file is then read
    by one task, so deliver large tables as many files.
    """
    # Lines end with \n only; otherwise a \r inside a value could be taken for the line end.
    breaks = {"multiLine": "true", "lineSep": "\n"} if line_breaks else {}
    return spark.read.options(**_READ, **breaks).schema(schema).csv(path, sep=sep, header=False)


def read_untyped(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """All fields as strings named _c0, _c1, ..."""
    return spark.read.options(**_READ).csv(path, sep=sep, header=False)


def read_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headerless delimited text with column types inferred by an extra scan.

    Inference reads the data once more; prefer `read_delimited` or an
    attribute-driven schema for large inputs.
    """
    return spark.read.options(**_READ).csv(path, sep=sep, header=False, inferSchema=True)


def write_delimited(
    df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists", rows_per_file: int = 0
) -> None:
    """Write a headerless delimited folder; by default fail if `path` exists.

    Nulls are written as empty fields and empty strings as "" so both read
    back as they were.  Timestamps keep their microseconds.  With
    `rows_per_file`, a task starts a new file after so many rows.
    """
    options = {**_VERBATIM, "timestampFormat": TIMESTAMPS, "maxRecordsPerFile": rows_per_file}
    df.write.mode(mode).options(**options).csv(path, sep=sep, header=False)
