"""Nearest neighbours and common listeners against plain definitions, with ties and crowded places."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.operators import companions, products
from playlens.operators.neighbours import nearest_rows, standardised


def expected_neighbours(points, k):
    found = {}
    for key, point in points.items():
        others = sorted((math.dist(point, other), name) for name, other in points.items() if name != key)
        found[key] = [name for _, name in others[:k]]
    return found


def neighbours(spark, points, k, cell_points):
    rows = spark.createDataFrame([(key, list(map(float, point))) for key, point in points.items()], "id string, point array<double>")
    found = defaultdict(dict)
    for r in nearest_rows(rows, "id", k, cell_points).collect():
        assert r.distance == pytest.approx(math.dist(points[r.id], points[r.neighbour]))
        found[r.id][r.rank] = r.neighbour
    return {key: [near[rank] for rank in range(1, len(near) + 1)] for key, near in found.items()}


def test_neighbours_on_a_grid_full_of_ties(spark):
    points = {f"t{n:03}": place for n, place in enumerate(itertools.product(range(9), range(9), range(2)))}
    assert neighbours(spark, points, 4, 10) == expected_neighbours(points, 4)


def test_neighbours_with_a_crowded_place(spark):
    rng = random.Random(4)
    points = {f"r{n:03}": (rng.gauss(0, 1), rng.gauss(0, 5)) for n in range(150)} | {f"c{n:03}": (0.5, 0.5) for n in range(90)}
    assert neighbours(spark, points, 5, 12) == expected_neighbours(points, 5)


def test_fewer_rows_than_neighbours(spark):
    points = {"a": (0, 0), "b": (0, 3), "c": (4, 0)}
    assert neighbours(spark, points, 10, 2000) == {"a": ["b", "c"], "b": ["a", "c"], "c": ["a", "b"]}
    assert neighbours(spark, {"a": (0, 0)}, 10, 2000) == {}


def test_constant_features_are_left_out(spark):
    rows = spark.createDataFrame([("a", 1.0, 7.0), ("b", 3.0, 7.0)], "id string, x double, y double")
    assert [len(r.point) for r in standardised(rows, ["x", "y"]).collect()] == [1, 1]
    equal = standardised(rows, ["y"])
    assert [(r.id, r.neighbour, r.distance) for r in nearest_rows(equal, "id").sort("id").collect()] == [("a", "b", 0), ("b", "a", 0)]


def test_common_listeners_of_broad_users_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(companions, "BLOCK_SONGS", 5)
    rng = random.Random(9)
    songs = [f"s{n:02}" for n in range(40)]
    heard = {"everything": set(songs), "much": set(songs[:30])} | {f"u{n}": set(rng.sample(songs, rng.randint(1, 9))) for n in range(25)}
    rows = spark.createDataFrame([(user, song) for user, own in heard.items() for song in own], "user_id string, song_id string")
    found = {(r.a, r.b): r.common for r in companions.common_listeners(rows).collect()}
    counts = {pair: sum(set(pair) <= own for own in heard.values()) for pair in itertools.combinations(songs, 2)}
    assert found == {pair: count for pair, count in counts.items() if count >= 2}
    assert companions.common_listeners(rows.where(F.lit(False))).count() == 0


def test_greatest_products_equal_scoring_all_pairs(spark, monkeypatch):
    # Small cells with few visitors each, so that cells are cut, left out and copied.
    for name, value in {"LONGEST_ITEMS": 40, "CELL_ITEMS": 30, "VISITORS": 20}.items():
        monkeypatch.setattr(products, name, value)
    rng = np.random.default_rng(3)
    vectors, points = rng.integers(-9, 10, (90, 4)).astype(float), rng.integers(-99, 100, (700, 4)).astype(float)
    wanted = [(1, 10, 60, 800)[k % 4] for k in range(90)]
    found = products.greatest_products(
        spark.createDataFrame([(k, v.tolist(), n) for k, (v, n) in enumerate(zip(vectors, wanted))], "id int, features array<float>, wanted int"),
        spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "id int, features array<float>"),
    ).toPandas().sort_values(["id", "position"])
    scores = vectors @ points.T
    for k, rows in found.groupby("id"):
        assert rows["position"].tolist() == list(range(1, min(wanted[k], 700) + 1))
        assert rows["product"].tolist() == sorted(scores[k], reverse=True)[: wanted[k]]
        assert rows["item"].is_unique and (scores[k][rows["item"]] == rows["product"]).all()
    assert found["id"].nunique() == 90
