"""Validation of play counts delivered as text.

A count is valid when the text, stripped of leading and trailing spaces and
tabs, is 1 to 18 ASCII digits.  Eighteen digits always fit in a signed 64-bit
integer, so the cast can never overflow.  Signs, decimal points, exponents,
'NaN' and digits of other scripts are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1 to 18 ASCII digits; \z anchors at the very end, so a trailing newline fails.
COUNT_PATTERN = r"^[0-9]{1,18}\z"
COUNT_PADDING = " \t"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped_count(c: str | Column = "play_count") -> Column:
    """The count text without leading and trailing spaces and tabs."""
    return F.btrim(_col(c), F.lit(COUNT_PADDING))


def parsed_count(c: str | Column = "play_count") -> Column:
    """The count as a bigint, or null when the text is not a clean whole number.

    Zero is a number here; callers that need a positive count filter on it.
    """
    text = stripped_count(c)
    return F.when(text.rlike(COUNT_PATTERN), text.try_cast("bigint"))


def count_rejection(c: str | Column = "play_count") -> Column:
    """Why a count fails validation, or null when it passes.

    'null_count' for a null, 'bad_count' for text that is not 1-18 ASCII
    digits, 'zero_count' for digits equal to 0.
    """
    raw = _col(c)
    number = parsed_count(raw)
    return (
        F.when(raw.isNull(), F.lit("null_count"))
        .when(number.isNull(), F.lit("bad_count"))
        .when(number == 0, F.lit("zero_count"))
    )
