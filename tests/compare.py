"""Compare a Spark result with a DuckDB reference query over the same tables.

Rows are compared as unordered lists of Python values: nulls stay None, NaN
stays NaN, floats are compared to 6 decimal places and timestamps as UTC.
"""

from __future__ import annotations

import datetime
import math
import os

import duckdb

from playlens.sources.tables import INPUT_TABLES


def duckdb_connection(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    cur = duckdb_connection(data_dir).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}") + 0.0
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "toArray"):
        return tuple(_norm(float(v)) for v in value.toArray())
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    cols, expected = duckdb_rows(sql, data_dir)
    assert list(spark_df.columns) == cols, (list(spark_df.columns), cols)
    actual = normalized(tuple(r) for r in spark_df.collect())
    expected = normalized(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"{a} != {e}"
