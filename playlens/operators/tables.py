"""Generic table operators used across the jobs.

These are the projections, filters, counts and unions the analyses apply to
any table; column names are parameters, so they work on interaction,
feature and label tables alike.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from playlens.functions.text import fixed_width


def select_as(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select columns and rename them: {source name: new name}, in mapping order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def cast_columns(df: DataFrame, types: Mapping[str, str | DataType], safe: bool = True) -> DataFrame:
    """Add or replace columns with a cast; `safe` gives null instead of an error."""
    cast = (lambda c, t: F.col(c).try_cast(t)) if safe else (lambda c, t: F.col(c).cast(t))
    return df.withColumns({c: cast(c, t) for c, t in types.items()})


def filter_equal(df: DataFrame, **values) -> DataFrame:
    """Rows where every named column equals its value (AND of equalities)."""
    cond = F.lit(True)
    for c, v in values.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond)


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows without a null in any of `cols`."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def all_finite(cols: Sequence[str]) -> Column:
    """Whether every named number is there: not null, NaN or infinite."""
    return reduce(lambda a, b: a & b, (F.col(c).isNotNull() & (F.abs(c) < float("inf")) for c in cols))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def label_counts(df: DataFrame, label: str, out: str = "count") -> DataFrame:
    """Rows per value of `label` (null is one group)."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias(out))


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "dataset", count_col: str = "records") -> DataFrame:
    """One row per named table with its number of rows, all counted in one job."""
    counts = [t.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(n).alias(name_col), count_col) for n, t in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def parse_fixed_width(lines: DataFrame, fields: Mapping[str, tuple[int, int]], keep: Sequence[str] = ("value",)) -> DataFrame:
    """Cut space-stripped fields from each line: {name: (1-based start, length)}."""
    return lines.select(*keep, *[fixed_width("value", start, length).alias(name) for name, (start, length) in fields.items()])
