"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from playlens.functions.counts import count_rejection, parsed_count, stripped_count
from playlens.functions.hashing import unit_hash
from playlens.functions.text import bare_track_id, fixed_width, strip_spaces
from playlens.functions.labels import binary_label

__all__ = [
    "bare_track_id",
    "binary_label",
    "count_rejection",
    "fixed_width",
    "parsed_count",
    "strip_spaces",
    "stripped_count",
    "unit_hash",
]
