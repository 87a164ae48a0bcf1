"""Periodic runs, the similarity join and embedding whitening against plain definitions."""

import random
import re

import numpy as np
import pytest

from playlens.llm import signature_trees
from playlens.llm.periodic_runs import periodic_runs, run_digests
from playlens.llm.whitening import bidiagonalise, whiten

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key string, component string, size int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(spark, texts):
    """Documents with extra columns whose names clash with those that operators use."""
    return spark.createDataFrame([(k, text, "en", "s", 1, "x", "y", 1) for k, text in enumerate(texts)], COLUMNS)


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(12, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looping_texts():
    """Made-up texts full of loops, from one to thirty different words."""
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "a " * 11, "a " * 12, "é\x1cz 中文 " * 9, "a b c d e f\n" * 2, "\t".join("abcabcabcabcabca" * 40)]
    for _ in range(300):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 30]))) for _ in range(rng.randint(0, 90))]
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randint(0, len(words)), rng.randint(1, 25)
            words[at:at] = (words[at:at + period] * 5)[: rng.randint(period, 4 * period)]
        texts.append(" ".join(words))
    return texts


def test_periodic_runs_match_a_plain_scan(spark):
    texts = looping_texts()
    found = {r.doc_id: r for r in periodic_runs(corpus(spark, texts)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = plain_runs(words)
        assert [tuple(r) for r in found[k].runs] == runs
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert found[k].collapsed == " ".join(word for at, word in enumerate(words) if at not in dropped)
        assert found[k].n_words == len(words)


def test_longest_run_and_texts_without_one(spark):
    rows = {r.doc_id: r for r in run_digests(corpus(spark, [None, "a b " * 6 + "c " * 12 + "d " * 12, "no run here"])).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (3, 0, 12, 2, 6000)
    for k in (0, 2):
        assert (rows[k].n_runs, rows[k].start, rows[k].length, rows[k].period, rows[k].exponent_milli) == (0, None, None, None, None)
    assert periodic_runs(corpus(spark, [])).count() == 0


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()


def similar_families():
    """Made-up texts around the threshold: families whose members differ in a few words, and odd texts."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7)))
    notice = [word() for _ in range(30)]
    texts = [None, "", " \n", "one", "ONE", "a b c d", "a b c d", "a b c", "é 中文 x y z"]
    for size in (8, 12, 20, 60, 150, 400, 900):
        base = [word() for _ in range(size)] + notice
        for _ in range(14):
            own = list(base)
            for _ in range(rng.randint(0, max(1, size // 40))):
                own[rng.randrange(len(own))] = word()
            texts.append(" ".join(own[: len(own) - rng.randint(0, size // 20)]))
    return texts


@pytest.mark.parametrize("block", [2048, 6])
def test_similar_texts_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(signature_trees, "BLOCK_TEXTS", block)
    texts = similar_families()
    sets = [shingles(text) for text in texts]
    reach = list(range(len(texts)))
    links = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            reach[a] = reach[b] = min(reach[a], reach[b])
    found = {r.doc_id: r for r in signature_trees.similar_texts(corpus(spark, texts)).collect()}
    assert [found[k].component_id for k in range(len(texts))] == reach
    assert [found[k].n_shingles for k in range(len(texts))] == [len(each) for each in sets]
    assert 20 < len(set(reach)) < len(texts) - 20


def test_similar_texts_of_an_empty_table(spark):
    assert signature_trees.similar_texts(corpus(spark, [])).count() == 0


def test_bidiagonalisation_finds_equal_and_missing_deviations():
    rng = np.random.default_rng(2)
    equal = np.vstack([np.eye(6), -np.eye(6)]) * 10
    thin = rng.standard_normal((40, 3)) @ rng.standard_normal((3, 9))
    for x in (equal, thin, rng.standard_normal((50, 12)), np.zeros((4, 3))):
        values, vectors = bidiagonalise(lambda g: x.T @ (x @ g), x.shape[1])
        assert np.allclose(values, np.linalg.svd(x, compute_uv=False)[: len(values)], atol=1e-9)
        assert np.allclose(np.linalg.norm(x @ vectors.T, axis=0), values, atol=1e-9)
        assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)))


def test_whitening_of_odd_rows(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((60, 5)) * [5, 4, 3, 2, 1]).astype(np.float32).tolist()
    rows = vectors + vectors[:20] + [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    table = spark.createDataFrame([(k, row, "x") for k, row in enumerate(rows)], "vec_id long, embedding array<float>, n string")
    found = whiten(table).toPandas()
    x = np.floor(256 * np.array(vectors, dtype=np.float64))
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(axis=0)
    variances, components = np.linalg.eigh(np.cov(different.T, bias=True))
    white = ((x - sums / n) @ components / np.sqrt(variances))[:, :0:-1]
    assert sorted(found.vec_id.unique()) == list(range(80)) and set(found.n) == {n}
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(got), np.abs(np.vstack([white, white[:20]])), atol=1e-9)
    assert found.identity_error.max() < 1e-9
    assert list(found[found.vec_id == 0].explained) == pytest.approx(list(variances[:0:-1] / variances.sum()))
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert list(found[found.component == 1].sort_values("vec_id").deviation)[:60] == [int(d) for d in deviation]


def test_whitening_without_differences(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    two = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).collect()
    assert sorted(abs(round(r.whitened, 9)) for r in two) == [1, 1]
