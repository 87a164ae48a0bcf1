"""Column types of delimited text whose lines differ in length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field behind its comma: quoted, with doubled quotes inside, or plain.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
# A whole number, decimal or exponent form, NaN or an infinity.
_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$"


def fields(line: str | Column) -> Column:
    """The fields of a comma-separated line, without their quotes, however many there are."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    inner = lambda field: F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda field: F.when(field.startswith('"'), inner(field)).otherwise(field))


def infer_types(lines: DataFrame, by: str) -> DataFrame:
    """The type of each column of several files: `by`, position (from 1), filled and found.

    `lines` has the text lines of all files in `value`, with the name of their file in `by`.
    filled counts fields that are not empty.  found is 'double' if these are all numbers,
    'string' if not, and null for an empty column.  Every line is read once, and each task
    counts before anything is shuffled.  Fields hold no line breaks.
    """
    number = F.when(F.col("field").rlike(_NUMBER), 1)
    counted = lines.select(by, F.posexplode(fields("value")).alias("at", "field")).groupBy(by, (F.col("at") + 1).alias("position")).agg(
        F.count(F.when(F.col("field") != "", 1)).alias("filled"), F.count(number).alias("numbers")
    )
    found = F.when(F.col("filled") > 0, F.when(F.col("filled") == F.col("numbers"), "double").otherwise("string"))
    return counted.select(by, "position", "filled", found.alias("found"))


def compare_types(lines: DataFrame, attributes: DataFrame) -> DataFrame:
    """Declared and found type of every column of the feature files.

    `lines` has feature_set and value; `attributes` the declared columns.  A column that
    only one side knows has a null on the other.
    """
    word = F.col("type")
    declared = F.when(word.isin("real", "NUMERIC"), "double").when(word.isin("string", "STRING"), "string")
    listed = attributes.groupBy("feature_set", F.col("line_no").alias("position")).agg(F.min(declared).alias("declared"))
    return listed.join(infer_types(lines, "feature_set"), ["feature_set", "position"], "full").select(
        "feature_set", "position", "declared", F.coalesce("filled", F.lit(0)).cast("long").alias("filled"), "found",
        F.coalesce(F.col("declared") == F.col("found"), F.lit(False)).alias("matches"),
    )
