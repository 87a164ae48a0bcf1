"""Generated inputs checked against plain-Python definitions.

Each example becomes one small DataFrame, so a few dozen examples run as a
few dozen Spark jobs.
"""

from __future__ import annotations

import itertools
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playlens.functions.counts import parsed_count
from playlens.operators.metrics import auroc
from playlens.operators.ordering import preceding_sums

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

COUNT_TEXT = st.text(alphabet=list("0123456789 \t+-.eE٣xN"), max_size=22)


def python_count(text):
    if text is None:
        return None
    stripped = text.strip(" \t")
    return int(stripped) if re.fullmatch(r"[0-9]{1,18}", stripped) else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), COUNT_TEXT), min_size=1, max_size=30))
def test_count_parsing_matches_definition(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "play_count string")
    got = [r[0] for r in df.select(parsed_count("play_count")).collect()]
    assert got == [python_count(t) for t in texts]


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from("abc"), st.integers(-50, 50), st.integers(0, 9)), min_size=1, max_size=60),
    st.integers(1, 6),
)
def test_preceding_sums_match_definition(spark, rows, ranges):
    unique = list({(g, v): (g, v, w) for g, v, w in rows}.values())
    df = spark.createDataFrame(unique, "g string, v int, w int")
    got = {(r.g, r.v): r.before_w for r in preceding_sums(df, ["v"], ["w"], groups=["g"], ranges=ranges).collect()}
    for g, v, _ in unique:
        assert got[(g, v)] == sum(w for g2, v2, w in unique if g2 == g and v2 < v)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 8).map(float), st.integers(0, 1)), min_size=2, max_size=50))
def test_auroc_matches_pair_counting(spark, pairs):
    df = spark.createDataFrame(pairs, "score double, label int")
    row = auroc(df).first()
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        assert row.auroc is None
        return
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    assert abs(row.auroc - wins / (len(pos) * len(neg))) < 1e-12
