"""Embedding whitening by Golub-Kahan-Lanczos bidiagonalisation.

Whitened embeddings have no correlated directions: each row is projected on the
principal components of all vectors and divided by the deviation along each.

The components come from the centred vectors X without forming their covariance.
A step multiplies X by a direction v and X transposed by the result u, both in one
pass over the stored vectors.  The steps turn X into a small bidiagonal matrix, whose
singular values and vectors give the deviations and components.

**Full reorthogonalisation without storing u.**  Every u has one entry for each vector
of the corpus, so u is never kept.  It always equals X g for a short g, and a pass
returns X'u beside it.  The products of u with all earlier ones follow from these
short vectors, so each new u and v is made orthogonal to all earlier ones, twice.

A pass sends one direction to the tasks and gets one vector back, whatever the
number of rows.  There are as many steps as dimensions, so that components with equal
deviations are all found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.frames import stored
from playlens.sources.tables import table_path

SCALE = 256
COMPONENTS = 4
BLOCK_ROWS = 4096
# A direction whose deviation is this small beside the largest has none but rounding errors.
NEGLIGIBLE = 1e-7


def scaled_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """The usable rows with `x`, their vector times `scale`, rounded down to whole numbers.

    Left out are null and empty vectors and those with null, NaN or infinite entries.  If
    lengths differ, only vectors of the most frequent length stay (ties: the longer).
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    length = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    return usable.where(F.size("embedding") == (length["length"] if length else 0)).select("vec_id", x.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(vectors: DataFrame) -> DataFrame:
    """The vectors packed into blocks, one row for up to BLOCK_ROWS of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0))
            cut = [x[k : k + BLOCK_ROWS].astype("<i8").tobytes() for k in range(0, len(x), BLOCK_ROWS)]
            yield pa.RecordBatch.from_pydict({"block": pa.array(cut, pa.binary())})

    return vectors.select("x").mapInArrow(run, "block binary")


def _summed(blocks: DataFrame, width: int, product: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of a product with as many entries as `size`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                made = product(np.frombuffer(block.as_buffer(), dtype="<i8").reshape(-1, width))
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "value": total})

    parts = blocks.mapInArrow(run, f"place int, value {kind}")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(sums.num_rows, dtype=np.float64 if kind == "double" else np.int64)
    out[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return out


def _without(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """The part of a vector that is orthogonal to the others, which are orthonormal."""
    if others:
        basis = np.array(others)
        for _ in range(2):
            vector = vector - basis.T @ (basis @ vector)
    return vector


def bidiagonalise(passes: Callable[[np.ndarray], np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of X, falling, and its right singular vectors as rows.

    `passes(g)` returns X'(X g).  X has `width` columns.
    """
    random = np.random.default_rng(1)

    def fresh(basis: list[np.ndarray]) -> np.ndarray:
        new = _without(random.standard_normal(width), basis)
        return new / np.linalg.norm(new)

    right = [fresh([])]
    # Each u is X g.  `left` holds g, and `back` holds X'u.
    left: list[np.ndarray] = []
    back: list[np.ndarray] = []
    small = np.zeros((width, width))
    beta, largest = 0.0, 0.0
    for k in range(width):
        g = right[k] - beta * left[-1] if beta else right[k]
        y = passes(g)
        for _ in range(2):
            if left:
                shares = np.array(left) @ y
                g = g - shares @ np.array(left)
                y = y - shares @ np.array(back)
        alpha = float(np.sqrt(max(g @ y, 0.0)))
        largest = max(largest, alpha, beta)
        found = alpha > NEGLIGIBLE * largest
        if found:
            small[k, k] = alpha
            left.append(g / alpha)
            back.append(y / alpha)
        if k + 1 == width:
            break
        rest = _without(back[-1], right) if found else np.zeros(width)
        beta = float(np.linalg.norm(rest))
        if beta > NEGLIGIBLE * largest:
            small[k, k + 1] = beta
            right.append(rest / beta)
        else:
            # Nothing new is in reach, so the steps go on from a direction not yet seen.
            beta = 0.0
            right.append(fresh(right))
    _, values, turned = np.linalg.svd(small)
    return values, turned @ np.array(right)


@dataclass
class Whitening:
    """What whitening needs to know of the different vectors."""

    count: int
    sums: np.ndarray  # per dimension, whole numbers
    variances: np.ndarray  # along each component, falling
    components: np.ndarray  # one unit vector in each row
    explained: np.ndarray  # share of the whole variance
    identity_error: float


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the components from each different `x` once; None if there is no vector."""
    first = vectors.first()
    if first is None:
        return None
    width = len(first["x"])
    blocks = stored(_blocks(vectors.select("x").distinct()), "different-vectors").persist()
    try:
        totals = _summed(blocks, width, lambda x: np.append(x.sum(axis=0), len(x)), "long")
        count, sums = int(totals[-1]), totals[:-1]
        mean = sums / count

        def passes(g: np.ndarray) -> np.ndarray:
            def both(x: np.ndarray) -> np.ndarray:
                centred = x - mean
                return centred.T @ (centred @ g)

            return _summed(blocks, width, both)

        whole = _summed(blocks, width, lambda x: ((x - mean) ** 2).sum(axis=0)).sum() / count
        values, found = bidiagonalise(passes, width)
        variances = values**2 / count
        real = min(components, int((values > NEGLIGIBLE * values[0]).sum()))
        variances, found = variances[:real], found[:real]
        scaled = found.T / np.sqrt(variances)

        def products(x: np.ndarray) -> np.ndarray:
            white = (x - mean) @ scaled
            return (white.T @ white).ravel()

        error = 0.0
        if real:
            error = float(np.abs(_summed(blocks, width, products).reshape(real, real) / count - np.eye(real)).max())
    finally:
        blocks.unpersist()
    return Whitening(count, sums, variances, found, variances / whole if real else variances, error)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable row's whitened values, one row for each component.

    Needs vec_id and embedding (an array of numbers); other columns are ignored.  Returns
    vec_id, component (from 1), n (different vectors), deviation (sum over dimensions of
    (n * x - sum)^2, null beyond 64 bits), whitened, explained and identity_error.

    Rows that `scaled_vectors` leaves out are missing.  Repeated rows are returned each
    time, but count once in the fit.  There are no more components than dimensions in which
    vectors differ, so an empty table, or one whose vectors are all equal, gives no rows.
    """
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    vectors = scaled_vectors(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"))
    fit = fit_whitening(vectors, components)
    if fit is None or not len(fit.variances):
        return embeddings.sparkSession.createDataFrame([], schema)
    mean, scaled, real = fit.sums / fit.count, fit.components.T / np.sqrt(fit.variances), len(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            rough = ((x - mean) ** 2).sum(axis=1) * float(fit.count) ** 2
            exact = ((fit.count * x - fit.sums) ** 2).sum(axis=1)
            deviation = pa.array(np.repeat(exact, real), mask=np.repeat(rough > 2.0**63 - 2.0**40, real))
            rows = len(x)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0).take(pa.array(np.repeat(np.arange(rows), real))),
                "component": np.tile(np.arange(1, real + 1, dtype=np.int32), rows),
                "n": np.full(rows * real, fit.count, dtype=np.int64),
                "deviation": deviation,
                "whitened": ((x - mean) @ scaled).ravel(),
                "explained": np.tile(fit.explained, rows),
                "identity_error": np.full(rows * real, fit.identity_error),
            })

    return vectors.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four directions in which embeddings differ most, evenly scaled."""
    return whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
