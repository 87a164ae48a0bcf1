"""Label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_label(c: str | Column, positive: str = "Electronic") -> Column:
    """1 on an exact, case-sensitive match with `positive`, else 0 (null gives 0)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")
