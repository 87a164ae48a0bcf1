"""Column profiles and correlations of feature tables.

`describe_columns` computes every statistic of every column in a single
aggregation and unpivots the one result row.  Pearson correlations are
covariances and standard deviations from one more aggregation, so the table
is scanned once and only partial aggregates are shuffled.  Spearman
correlations use Spark ML's rank correlation, whose global sort is range
partitioned across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STAT_COLUMNS = ("n", "mean", "stddev", "min_value", "max_value")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def describe_columns(df: DataFrame, cols: Sequence[str], positions: Sequence[int] | None = None) -> DataFrame:
    """Per column: n (non-null), mean, sample stddev, min and max as doubles.

    Columns: feature, position, n, mean, stddev, min_value, max_value.  All
    statistics come from one aggregation; its single row is unpivoted with
    stack().  The expressions are written as SQL text so a wide table costs
    one parse, not thousands of calls into the JVM.
    """
    positions = list(positions) if positions is not None else list(range(1, len(cols) + 1))
    aggs = []
    for i, c in enumerate(cols):
        x = f"CAST({_quote(c)} AS DOUBLE)"
        aggs += [
            f"count({x}) AS _{i}_n",
            f"avg({x}) AS _{i}_mean",
            f"stddev_samp({x}) AS _{i}_stddev",
            f"min({x}) AS _{i}_min_value",
            f"max({x}) AS _{i}_max_value",
        ]
    stats = df.agg(*[F.expr(a) for a in aggs])
    rows = ", ".join(
        f"{_literal(c)}, CAST({p} AS INT), " + ", ".join(f"_{i}_{st}" for st in STAT_COLUMNS)
        for i, (c, p) in enumerate(zip(cols, positions))
    )
    return stats.selectExpr(
        f"stack({len(cols)}, {rows}) AS (feature, position, {', '.join(STAT_COLUMNS)})"
    )


def finite_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose `cols` are all non-null, non-NaN and finite."""
    cond = F.lit(True)
    for c in cols:
        x = F.col(c).cast("double")
        cond = cond & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return df.where(cond)


def pearson_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of `cols` (rows as given).

    Columns: col_a, col_b, corr.  corr is 1 on the diagonal, symmetric, and
    null when either column is constant or there are fewer than two rows.
    One aggregation computes the sample standard deviations and covariances
    (numerically stable, merged across tasks); the result row is unpivoted.
    """
    cols = list(cols)
    x = [f"CAST({_quote(c)} AS DOUBLE)" for c in cols]
    aggs = [f"stddev_samp({x[i]}) AS _sd_{i}" for i in range(len(cols))]
    # Rounding can leave a constant column a tiny deviation, so its range decides.
    aggs += [f"min({x[i]}) < max({x[i]}) AS _varies_{i}" for i in range(len(cols))]
    aggs += [
        f"covar_samp({x[i]}, {x[j]}) AS _cov_{i}_{j}"
        for i in range(len(cols))
        for j in range(i + 1, len(cols))
    ]
    stats = df.agg(*[F.expr(a) for a in aggs])

    def corr(i: int, j: int) -> str:
        usable = f"(_varies_{i} AND _varies_{j} AND _sd_{i} > 0 AND _sd_{j} > 0)"
        if i == j:
            return f"CASE WHEN {usable} THEN CAST(1.0 AS DOUBLE) END"
        return f"CASE WHEN {usable} THEN _cov_{min(i, j)}_{max(i, j)} / (_sd_{i} * _sd_{j}) END"

    rows = ", ".join(
        f"{_literal(a)}, {_literal(b)}, CAST({corr(i, j)} AS DOUBLE)"
        for i, a in enumerate(cols)
        for j, b in enumerate(cols)
    )
    return stats.selectExpr(f"stack({len(cols) ** 2}, {rows}) AS (col_a, col_b, corr)")


def spearman_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Spearman correlation of every ordered pair of `cols`: Pearson correlation
    of the columns' ranks, tied values sharing their average rank.

    Ranking is Spark ML's distributed rank correlation (a global sort with
    tie-averaged ranks, then a Gramian); only the len(cols)^2 matrix reaches
    the driver.  One small aggregation first finds the row count and the
    constant columns, whose correlations are null, as they are with fewer
    than two rows.
    """
    cols = list(cols)
    spark = df.sparkSession
    numbers = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    guard = numbers.agg(
        F.count(F.lit(1)).alias("_n"),
        *[(F.min(c) == F.max(c)).alias(f"_const_{i}") for i, c in enumerate(cols)],
    ).first()
    n = guard["_n"]
    constant = [bool(guard[f"_const_{i}"]) for i in range(len(cols))]
    matrix = None
    if n >= 2 and not all(constant):
        vectors = VectorAssembler(inputCols=cols, outputCol="_v").transform(numbers).select("_v")
        matrix = Correlation.corr(vectors, "_v", "spearman").first()[0].toArray()

    def value(i: int, j: int):
        if matrix is None or constant[i] or constant[j]:
            return None
        v = float(matrix[i][j])
        return None if math.isnan(v) else (1.0 if i == j else v)

    rows = [(a, b, value(i, j)) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return spark.createDataFrame(rows, "col_a string, col_b string, corr double")


def correlation_matrix(df: DataFrame, cols: Sequence[str], method: str = "pearson") -> DataFrame:
    """Long-format correlation matrix: 'pearson' or 'spearman' (average ranks)."""
    if method == "pearson":
        return pearson_matrix(df, cols)
    if method == "spearman":
        return spearman_matrix(df, cols)
    raise ValueError(f"unknown correlation method {method!r}")


def prune_correlated(corr_rows: list, cols: Sequence[str], threshold: float = 0.9) -> list[tuple]:
    """Greedy choice of features from a correlation matrix.

    Walk `cols` in order; keep a column unless its absolute correlation with
    an already kept column reaches `threshold` (null never drops).  Returns
    (feature, position, kept, dropped_for) tuples.  The matrix has one entry
    per pair of columns, so this runs on the driver over len(cols)^2 values.
    """
    corr = {(r["col_a"], r["col_b"]): r["corr"] for r in corr_rows}
    kept: list[str] = []
    out = []
    for pos, c in enumerate(cols, start=1):
        blocker = next((k for k in kept if corr.get((c, k)) is not None and abs(corr[(c, k)]) >= threshold), None)
        if blocker is None:
            kept.append(c)
        out.append((c, pos, blocker is None, blocker))
    return out


def label_balance(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows and share of each label value (shares sum to 1)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("share", F.col("rows") / total)
