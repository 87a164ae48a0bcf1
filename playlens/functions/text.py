"""Text cuts used on check lines and track identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing space characters (only U+0020)."""
    return F.btrim(_col(c), F.lit(" "))


def fixed_width(c: str | Column, start: int, length: int) -> Column:
    """Characters start..start+length-1 (1-based code points), space-stripped.

    A line shorter than `start` gives the empty string, never null.
    """
    return strip_spaces(F.substring(_col(c), start, length))


def bare_track_id(c: str | Column = "raw_track_id") -> Column:
    """Track ID without any single quote, then space-stripped; case is kept."""
    return strip_spaces(F.regexp_replace(_col(c), "'", ""))
