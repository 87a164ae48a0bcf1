"""Readers and writers: the input tables, raw text lines, delimited text,
attribute-driven schemas and dataset inventories."""

from playlens.sources.tables import INPUT_TABLES, Tables, read_table, table_path
from playlens.sources.text import read_delimited, read_inferred, read_lines, read_untyped, write_delimited
from playlens.sources.attributes import (
    attribute_schema,
    attribute_struct,
    read_with_attributes,
)
from playlens.sources.inventory import dataset_line_counts, dataset_sizes

__all__ = [
    "INPUT_TABLES",
    "Tables",
    "attribute_schema",
    "attribute_struct",
    "dataset_line_counts",
    "dataset_sizes",
    "read_delimited",
    "read_inferred",
    "read_lines",
    "read_table",
    "read_untyped",
    "read_with_attributes",
    "table_path",
    "write_delimited",
]
