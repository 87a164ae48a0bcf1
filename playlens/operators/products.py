"""The items with the greatest products for each of many vectors, exactly, without scoring all pairs.

A product is the sum over the dimensions of what a vector and an item have in common, such
as the predicted count of a user and a song.  Long items give the greatest products, so each
vector is first scored with the longest ones.  The last product that it then needs is its
reach.  All other items are dealt to cells of nearby points.  The bounding box of a cell
limits the products with its items, and a vector visits only cells that may hold one
beyond its reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.operators.neighbours import median_cuts
from playlens.session import scratch_root

LONGEST_ITEMS = 4096
CELL_ITEMS = 2000
# The cuts between cells come from a sample of so many items; every item is then put in its cell.
SAMPLED_ITEMS = 50_000
# Vectors that visit one copy of a cell, about; a cell with more visitors is copied.
VISITORS = 20_000
# Products that one step computes; bounds its memory.
PRODUCTS_PER_STEP = 1 << 21


def _stacked(features: pd.Series) -> np.ndarray:
    return np.stack(features.tolist()).astype(np.float64)


def _greatest(vectors: pd.DataFrame, items: np.ndarray, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each vector the `wanted` items with the greatest products from `reach` up, and these products."""
    features, wanted, reach = _stacked(vectors["features"]), vectors["wanted"].to_numpy(), vectors["reach"].to_numpy()
    step = max(1, PRODUCTS_PER_STEP // len(points))
    for start in range(0, len(features), step):
        for row, products in enumerate(features[start : start + step] @ points.T, start):
            found = np.flatnonzero(products >= reach[row])
            if len(found) > wanted[row]:
                found = found[np.argpartition(-products[found], wanted[row] - 1)[: wanted[row]]]
            yield items[found], products[found]


def greatest_products(vectors: DataFrame, items: DataFrame) -> DataFrame:
    """The items with the greatest products for each vector: id, position (from 1), item and product.

    `vectors` has a unique id, features and the number of items wanted (1 or more), and
    `items` a unique id and features.  Equal products come in the order of the items' ids.
    """
    scratch_root(vectors.sparkSession)
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    items = items.select(F.col("id").cast("long").alias("item"), "features", length.alias("length")).checkpoint()
    result = "id long, wanted long, item long, product double"
    longest = items.orderBy(F.desc("length"), "item").limit(LONGEST_ITEMS).toPandas()
    if longest.empty:
        return vectors.sparkSession.createDataFrame([], "id long, position int, item long, product double")
    first_items, first_points = longest["item"].to_numpy(), _stacked(longest["features"])
    last_length, last_item = float(longest["length"].iloc[-1]), int(longest["item"].iloc[-1])
    others = items.where((F.col("length") < last_length) | ((F.col("length") == last_length) & (F.col("item") > last_item)))

    depth = max(0, int(np.ceil(np.log2(max(others.count(), 1) / CELL_ITEMS))))
    if depth:
        cut = median_cuts(_stacked(others.orderBy(F.xxhash64("item")).limit(SAMPLED_ITEMS).toPandas()["features"]), depth)

    def with_cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(cell=cut(_stacked(frame["features"])) if depth else 1)

    members = others.select("item", "features").mapInPandas(with_cells, "item long, features array<float>, cell long").checkpoint()
    # One box for each cell, so one for every `CELL_ITEMS` items: on the driver and in every task.
    dims = range(first_points.shape[1])
    boxes = members.groupBy("cell").agg(
        *(F.min(F.col("features")[dim]).alias(f"low{dim}") for dim in dims),
        *(F.max(F.col("features")[dim]).alias(f"high{dim}") for dim in dims),
    ).toPandas()
    cells = boxes["cell"].to_numpy()
    low, high = (boxes[[f"{end}{dim}" for dim in dims]].to_numpy(dtype=np.float64) for end in ("low", "high"))

    def start(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 512):
                part = frame.iloc[at : at + 512].assign(reach=-np.inf)
                found = list(_greatest(part, first_items, first_points))
                reach = np.array([
                    products.min() if len(products) == wanted else -np.inf for (_, products), wanted in zip(found, part["wanted"])
                ])
                features = _stacked(part["features"])
                most = np.maximum(features, 0) @ high.T + np.minimum(features, 0) @ low.T
                # Rounding must not hide a cell that ends right at the reach.
                visits = most >= (reach - 1e-9 * np.abs(reach))[:, None]
                yield part.assign(
                    reach=reach, visits=[cells[own] for own in visits],
                    items=[own for own, _ in found], products=[products for _, products in found],
                )

    started = vectors.select(F.col("id").cast("long").alias("id"), "features", F.col("wanted").cast("long").alias("wanted")).mapInPandas(
        start,
        "id long, features array<float>, wanted long, reach double, visits array<long>, items array<long>, products array<double>",
    ).checkpoint()
    visitors = started.select("id", "features", "wanted", "reach", F.explode("visits").alias("cell"))
    copies = visitors.groupBy("cell").agg(F.ceil(F.count("*") / VISITORS).alias("copies")).checkpoint()
    callers = visitors.join(F.broadcast(copies), "cell").withColumn("copy", F.pmod(F.xxhash64("id"), "copies"))
    hosts = members.join(F.broadcast(copies), "cell").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))

    def visit(own: pd.DataFrame, guests: pd.DataFrame) -> pd.DataFrame:
        found = list(_greatest(guests, own["item"].to_numpy(), _stacked(own["features"]))) if len(own) and len(guests) else []
        if not found:
            return pd.DataFrame({"id": [], "wanted": [], "item": [], "product": []})
        sizes = [len(items) for items, _ in found]
        return pd.DataFrame({
            "id": np.repeat(guests["id"].to_numpy(), sizes), "wanted": np.repeat(guests["wanted"].to_numpy(), sizes),
            "item": np.concatenate([items for items, _ in found]), "product": np.concatenate([products for _, products in found]),
        })

    visited = hosts.groupBy("cell", "copy").cogroup(callers.groupBy("cell", "copy")).applyInPandas(visit, result)
    at_start = started.select("id", "wanted", F.explode(F.arrays_zip("items", "products")).alias("own")).select(
        "id", "wanted", F.col("own.items").alias("item"), F.col("own.products").alias("product")
    )
    order = Window.partitionBy("id").orderBy(F.desc("product"), "item")
    listed = at_start.union(visited).withColumn("position", F.row_number().over(order))
    return listed.where("position <= wanted").select("id", "position", "item", "product")
