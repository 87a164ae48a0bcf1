"""Exact nearest neighbours of points, without comparing all pairs.

The space is cut into cells of about CELL_POINTS points by planes through medians.  A
point first finds its neighbours inside its own cell.  The distance to the last of them
is its reach.  It then visits only cells whose bounding box begins within that reach, so
nothing nearer can be missed.

Rows at exactly the same place count as one place with its first few IDs, however many
they are, so a crowded place neither fills a cell nor multiplies the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.session import scratch_root

CELL_POINTS = 2000
# The medians come from a sample of so many places; every place is then put in its cell.
SAMPLED_PLACES = 50_000
# Distances that one step computes; bounds its memory.
DISTANCES_PER_STEP = 1 << 21

Cutter = Callable[[np.ndarray], np.ndarray]


def median_cuts(sample: np.ndarray, depth: int) -> Cutter:
    """A function from points to cell numbers: `depth` cuts, each through the widest dimension."""
    dims, cuts = np.zeros(1 << depth, dtype=np.int64), np.zeros(1 << depth)
    parts = {1: sample}
    for node in range(1, 1 << depth):
        part = parts.pop(node)
        if len(part):
            dims[node] = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
            cuts[node] = np.median(part[:, dims[node]])
        above = part[:, dims[node]] > cuts[node]
        parts[2 * node], parts[2 * node + 1] = part[~above], part[above]

    def cell(points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(depth):
            node = 2 * node + (points[np.arange(len(points)), dims[node]] > cuts[node])
        return node

    return cell


def _points(column: pd.Series) -> np.ndarray:
    return np.stack(column.tolist()) if len(column) else np.zeros((0, 0))


def _nearest(points: np.ndarray, members: np.ndarray, k: int, own: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each point the k nearest members, as (point, members, distances).

    Of equally near members the first ones count.  With `own`, points and members are the
    same, and a point is no neighbour of itself.
    """
    step = max(1, DISTANCES_PER_STEP // max(1, members.size))
    for start in range(0, len(points), step):
        distances = np.sqrt(((points[start : start + step, None] - members[None]) ** 2).sum(axis=2))
        if own:
            distances[np.arange(len(distances)), np.arange(start, start + len(distances))] = np.inf
        last = np.partition(distances, k - 1, axis=1)[:, k - 1] if distances.shape[1] > k else np.full(len(distances), np.inf)
        for row, (found, limit) in enumerate(zip(distances, last)):
            near = np.flatnonzero((found <= limit) & (found < np.inf))
            near = near[np.argsort(found[near], kind="stable")][:k]
            yield start + row, near, found[near]


def nearest_places(places: DataFrame, k: int, cell_points: int = CELL_POINTS) -> DataFrame:
    """The k nearest other places of every place: `place`, `neighbour` and `distance`.

    `places` has a different string in `place` and different coordinates in `point`, an
    array of doubles, in every row.  Equally near places are taken in the order of `place`.
    Some further neighbours may be returned too.
    """
    spark = places.sparkSession
    scratch_root(spark)
    places = places.select("place", "point").checkpoint()
    result = "place string, neighbour string, distance double"
    count = places.count()
    if count < 2:
        return spark.createDataFrame([], result)
    depth = max(0, int(np.ceil(np.log2(count / cell_points))))
    if depth:
        sample = places.orderBy(F.xxhash64("place")).limit(SAMPLED_PLACES).toPandas()
        cut = median_cuts(_points(sample["point"]), depth)

    def with_cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(cell=cut(_points(frame["point"])) if depth else 1)

    members = places.mapInPandas(with_cells, "place string, point array<double>, cell long").checkpoint()
    # One box for each cell, so one for every `cell_points` places: on the driver and in every task.
    boxes = members.select("cell", F.posexplode("point").alias("dim", "at")).groupBy("cell", "dim").agg(
        F.min("at").alias("low"), F.max("at").alias("high")
    ).toPandas().pivot(index="cell", columns="dim", values=["low", "high"])
    cells, low, high = boxes.index.to_numpy(), boxes["low"].to_numpy(), boxes["high"].to_numpy()

    def inside(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("place", ignore_index=True)
        points, rows = _points(frame["point"]), []
        for row, near, distances in _nearest(points, points, k, own=True):
            reach = distances[-1] if len(near) == k else np.inf
            away = np.sqrt((np.maximum(np.maximum(low - points[row], points[row] - high), 0) ** 2).sum(axis=1))
            # Rounding must not hide a cell that begins right at the reach.
            visits = cells[(away <= reach * (1 + 1e-12)) & (cells != frame["cell"][0])]
            rows.append((frame["place"][row], points[row], reach, visits, frame["place"].to_numpy()[near], distances))
        return pd.DataFrame(rows, columns=["place", "point", "reach", "visits", "neighbours", "distances"])

    first = members.groupBy("cell").applyInPandas(
        inside,
        "place string, point array<double>, reach double, visits array<long>, neighbours array<string>, distances array<double>",
    ).checkpoint()
    guests = first.select("place", "point", "reach", F.explode("visits").alias("cell"))

    def visited(hosts: pd.DataFrame, callers: pd.DataFrame) -> pd.DataFrame:
        hosts = hosts.sort_values("place", ignore_index=True)
        names, rows = hosts["place"].to_numpy(), []
        for row, near, distances in _nearest(_points(callers["point"]), _points(hosts["point"]), k, own=False):
            close = distances <= callers["reach"][row]
            rows += [(callers["place"][row], names[at], far) for at, far in zip(near[close], distances[close])]
        return pd.DataFrame(rows, columns=["place", "neighbour", "distance"])

    at_home = first.select("place", F.explode(F.arrays_zip("neighbours", "distances")).alias("near")).select(
        "place", F.col("near.neighbours").alias("neighbour"), F.col("near.distances").alias("distance")
    )
    return at_home.union(members.groupBy("cell").cogroup(guests.groupBy("cell")).applyInPandas(visited, result))


def standardised(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add `point`: the features, each divided by its sample standard deviation.

    A feature that is equal in all rows is left out.
    """
    spread = rows.agg(
        *(F.stddev_samp(c).alias(c) for c in features), *((F.min(c) < F.max(c)).alias(f"{c}_varies") for c in features)
    ).first()
    scaled = [F.col(c) / F.lit(spread[c]) for c in features if spread[f"{c}_varies"]]
    return rows.withColumn("point", F.array(*scaled).cast("array<double>"))


def nearest_rows(rows: DataFrame, key: str, k: int = 10, cell_points: int = CELL_POINTS) -> DataFrame:
    """The k nearest other rows of every row: `key`, `rank`, `neighbour`, `distance`.

    `rows` has a unique string `key` and a `point`.  Equally near rows come in the order of
    their keys.  With k rows or fewer, all others are listed.
    """
    # The first k + 1 keys of a place are enough for its own rows and for its neighbours.
    order = Window.partitionBy("point").orderBy(key)
    leading = rows.select(key, "point", F.row_number().over(order).alias("number")).where(F.col("number") <= k + 1)
    places = leading.groupBy("point").agg(F.array_sort(F.collect_list(key)).alias("keys")).withColumn("place", F.col("keys")[0])
    scratch_root(rows.sparkSession)
    places = places.checkpoint()
    near = nearest_places(places, k, cell_points).join(
        places.select(F.col("place").alias("neighbour"), F.col("keys").alias("neighbour_keys")), "neighbour"
    ).groupBy("place").agg(F.array_sort(F.collect_list(F.struct("distance", "neighbour", "neighbour_keys"))).alias("near"))
    others = F.flatten(F.transform(
        F.slice(F.coalesce("near", F.array().cast(near.schema["near"].dataType)), 1, k),
        lambda n: F.transform(n["neighbour_keys"], lambda other: F.struct(n["distance"].alias("distance"), other.alias("neighbour"))),
    ))
    same = F.transform("keys", lambda other: F.struct(F.lit(0.0).alias("distance"), other.alias("neighbour")))
    known = places.join(near, "place", "left").select("point", F.slice(F.array_sort(F.concat(same, others)), 1, k + 1).alias("near"))
    listed = rows.select(key, "point").join(known, "point").select(
        key, F.posexplode(F.slice(F.filter("near", lambda n: n["neighbour"] != F.col(key)), 1, k)).alias("position", "near")
    )
    return listed.select(key, (F.col("position") + 1).alias("rank"), "near.neighbour", "near.distance")
