"""Repeatable uniform numbers derived from keys.

u(seed, key) is the first 8 hex digits of md5(seed || ':' || key), read as an
unsigned integer and divided by 2^32.  It depends only on the key, so samples
and splits built on it do not change when the data is repartitioned, retried
or read in a different order, unlike randomSplit or sample.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_hash(seed: str | int, key: Column) -> Column:
    """A number in [0, 1) that is a fixed function of (seed, key)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)
