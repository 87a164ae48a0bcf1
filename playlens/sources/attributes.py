"""Schemas stored as data: one attribute row per column of a feature file.

Each attribute row names a column and a type word.  The words 'real' and
'NUMERIC' declare numbers (read as double), 'string' and 'STRING' declare
text; any other word is an error.  Column order is the line order, so the
rows are sorted by line number and never depend on partition order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from playlens.functions.text import strip_spaces

# Type words of the attribute files and the Spark type each one declares.
NUMERIC_WORDS = ("real", "NUMERIC")
TEXT_WORDS = ("string", "STRING")


class AttributeSchemaError(ValueError):
    """The attribute rows do not describe a usable schema."""


def data_type_of(word) -> F.Column:
    """'double' or 'string' for a known type word, null for any other."""
    return (
        F.when(word.isin(*NUMERIC_WORDS), F.lit("double"))
        .when(word.isin(*TEXT_WORDS), F.lit("string"))
    )


def attribute_schema(attributes: DataFrame) -> DataFrame:
    """The typed, ordered column list of every feature file.

    Columns: feature_set, position, column_name, data_type, valid.  `valid`
    is false on every row of a feature file that has an unknown type word.
    """
    typed = attributes.select(
        "feature_set",
        F.col("line_no").cast("int").alias("position"),
        strip_spaces("name").alias("column_name"),
        data_type_of(F.col("type")).alias("data_type"),
    )
    per_set = Window.partitionBy("feature_set")
    return typed.withColumn(
        "valid", F.min(F.col("data_type").isNotNull()).over(per_set)
    )


def attribute_struct(attributes: DataFrame, feature_set: str) -> StructType:
    """The StructType one feature file declares, in line order.

    Each field carries its attribute line number in its metadata
    ("line_no").  Only the attribute rows of that file reach the driver: one
    row per column.
    Raises AttributeSchemaError naming any unknown type word.
    """
    rows = (
        attributes.where(F.col("feature_set") == feature_set)
        .select(F.col("line_no").cast("int").alias("line_no"), "name", "type")
        .orderBy("line_no")
        .collect()
    )
    if not rows:
        raise AttributeSchemaError(f"no attribute rows for feature set {feature_set!r}")
    fields = []
    for row in rows:
        name = (row["name"] or "").strip(" ")
        if row["type"] in NUMERIC_WORDS:
            dtype = DoubleType()
        elif row["type"] in TEXT_WORDS:
            dtype = StringType()
        else:
            raise AttributeSchemaError(
                f"unknown type word {row['type']!r} for column {name!r} "
                f"(line {row['line_no']}) of feature set {feature_set!r}"
            )
        fields.append(StructField(name, dtype, True, metadata={"line_no": row["line_no"]}))
    return StructType(fields)


def apply_attribute_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Check that `df` has exactly the declared columns in order, then cast."""
    declared = [f.name for f in schema.fields]
    if list(df.columns) != declared:
        raise AttributeSchemaError(
            f"feature columns {list(df.columns)} do not match the attribute list {declared}"
        )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_with_attributes(
    spark: SparkSession,
    path: str,
    attributes: DataFrame,
    feature_set: str,
    fmt: str = "csv",
) -> DataFrame:
    """Read a feature file under the schema its attribute rows declare.

    Headerless CSV is read directly with the declared schema (no inference
    scan); self-describing formats such as Parquet are checked and cast.
    """
    schema = attribute_struct(attributes, feature_set)
    if fmt == "csv":
        return spark.read.schema(schema).csv(path, header=False)
    return apply_attribute_schema(spark.read.format(fmt).load(path), schema)
