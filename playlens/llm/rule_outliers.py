"""Quality rules: an isolation forest on the rule statistics of documents.

Every text is described by rule statistics such as its share of symbols or capitals.
An isolation forest splits these at random; documents that a few splits set apart
from all others are anomalous.  Labelled documents say which statistics matter and
set the threshold: it best tells bad documents from good ones while it keeps nearly
all good ones.  Two plain rules also reject very short and very repetitive texts.

Nothing is sampled.  The documents are dealt to the trees, which grow level by level:
Spark finds the range of each statistic at every node, and only these ranges are collected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.frames import map_batches, read_documents, stored
from playlens.llm.shingles import runs_of_words, text_bytes, word_bounds, word_hashes
from playlens.operators.ordering import preceding_sums
from playlens.sources.tables import table_path

# Every tree gets TREE_ROWS rows at least, if there are so many.
TREES, TREE_ROWS, TREE_DEPTH = 100, 256, 8
# Share of good labelled documents that the threshold must keep.
GOOD_KEPT = 0.99
# A statistic counts if it orders a good and a bad document alike in this share of
# pairs beyond chance, which is one half.
TELLING = 0.3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Further counts that only the forest looks at.
SHAPES = ("n_distinct_words", "n_upper", "n_digits", "n_marks", "n_lines")
MEASURES = 8
WINDOW = 5

_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_UPPER, _DIGIT = (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57)
_MARK = np.isin(_BYTES, list(b".,;:!?"))


def rule_counts(text: str | None) -> tuple[int, ...]:
    """The COUNTS and SHAPES of a text; a null text has no words.

    Words are runs of anything but the space and 0x09-0x0D, compared exactly.
    """
    data = text_bytes(text)
    starts, ends = word_bounds(data)
    words = word_hashes(data, starts, ends, fold_case=False)
    seen = np.bincount(data, minlength=256)
    # A character of several bytes counts by its first byte.
    spaces = seen[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]].sum()
    word_chars = len(data) - seen[0x80:0xC0].sum() - spaces
    repeated = 0
    if len(words) > WINDOW:
        _, which, times = np.unique(runs_of_words(words, WINDOW), return_inverse=True, return_counts=True)
        covers = np.zeros(len(words) + 1, dtype=np.int64)
        again = np.flatnonzero(times[which] > 1)
        covers[again] += 1
        covers[again + WINDOW] -= 1
        repeated = int((np.cumsum(covers) > 0).sum())
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
    return (
        len(words), int(word_chars), int(seen[_SYMBOL].sum()), len(lines) - len(set(lines)), repeated,
        len(np.unique(words)), int(seen[_UPPER].sum()), int(seen[_DIGIT].sum()), int(seen[_MARK].sum()), len(lines),
    )


def _measures(counts: tuple) -> np.ndarray:
    """What the forest splits on: ratios of the counts, so that length alone is no anomaly."""
    words, chars, symbols, dup_lines, repeats, distinct, upper, digits, marks, lines = np.array(counts, dtype=np.float64)
    per_word, per_char, per_line = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.column_stack([
        chars / per_word, symbols / per_word, dup_lines / per_line, repeats / per_word, upper / per_char,
        digits / per_char, marks / per_word, np.log1p(words) * (1 - distinct / per_word),
    ])


@dataclass(frozen=True)
class IsolationForest:
    """Random trees in arrays: tree x node.  The root is node 1, and node n splits into 2n and 2n + 1."""

    feature: np.ndarray
    cut: np.ndarray
    splits: np.ndarray
    depth: np.ndarray
    usual: float

    def nodes(self, rows: np.ndarray, trees: np.ndarray) -> np.ndarray:
        """The node that each row reaches in each of its trees."""
        node = np.ones(trees.shape, dtype=np.int64)
        for _ in range(TREE_DEPTH):
            value = np.take_along_axis(rows, self.feature[trees, node], axis=1)
            node = np.where(self.splits[trees, node], 2 * node + (value >= self.cut[trees, node]), node)
        return node

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1: how easily splits set each row apart; about 0.5 is usual."""
        trees = np.broadcast_to(np.arange(TREES), (len(rows), TREES))
        return 2.0 ** (-self.depth[trees, self.nodes(rows, trees)].mean(axis=1) / self.usual)


def _expected_depth(rows: np.ndarray) -> np.ndarray:
    """The mean depth at which a random tree over so many rows finds one that isn't there."""
    several = np.maximum(rows, 2)
    return np.where(rows < 2, 0.0, 2.0 * (np.log(several - 1) + 0.5772156649) - 2.0 * (several - 1) / several)


def grow_forest(counted: DataFrame, chosen: np.ndarray, seed: int = 1) -> IsolationForest:
    """Grow TREES trees over all rows, which have a doc_id, the COUNTS and the SHAPES.

    `chosen` are the places of the measures to split on.  Each row is dealt to one tree,
    or to as many as it takes to give every tree TREE_ROWS rows.
    """
    random = np.random.default_rng(seed)
    count = counted.count()
    shares = min(TREES, -(-TREES * TREE_ROWS // max(count, 1)))
    shape = (TREES, 2 << TREE_DEPTH)
    forest = IsolationForest(
        np.zeros(shape, dtype=np.int64), np.zeros(shape), np.zeros(shape, dtype=bool), np.zeros(shape),
        max(float(_expected_depth(np.array(count * shares / TREES))), 1e-9),
    )
    dealt = counted.select(F.pmod(F.xxhash64("doc_id"), F.lit(TREES)).alias("tree"), *COUNTS, *SHAPES)
    names = [f"m{place}" for place in chosen]
    for level in range(TREE_DEPTH + 1):

        def reach(first: list, *counts: list, level: int = level) -> tuple:
            """The rows at the nodes of this level, once for each of their trees."""
            rows = _measures(counts)[:, chosen]
            trees = (np.array(first)[:, None] + np.arange(shares)) % TREES
            nodes = forest.nodes(rows, trees)
            row, share = np.nonzero(nodes >= 1 << level)
            return trees[row, share], nodes[row, share], *rows[row].T

        ranges = map_batches(dealt, reach, "tree long, node long, " + ", ".join(f"{name} double" for name in names)).groupBy(
            "tree", "node"
        ).agg(
            F.count("*").alias("held"), *(F.min(name).alias(f"low_{name}") for name in names),
            *(F.max(name).alias(f"high_{name}") for name in names),
        ).toPandas().sort_values(["tree", "node"])
        tree, node = ranges["tree"].to_numpy(), ranges["node"].to_numpy()
        low, high = (ranges[[f"{end}_{name}" for name in names]].to_numpy() for end in ("low", "high"))
        forest.depth[tree, node] = level + _expected_depth(ranges["held"].to_numpy())
        varied = high > low
        split = np.flatnonzero(varied.any(axis=1)) if level < TREE_DEPTH else []
        if not len(split):
            break
        tree, node = tree[split], node[split]
        feature = np.argmax(random.random(varied[split].shape) * varied[split], axis=1)
        forest.feature[tree, node] = feature
        forest.cut[tree, node] = random.uniform(low[split, feature], high[split, feature])
        forest.splits[tree, node] = True
        forest.depth[tree, 2 * node] = forest.depth[tree, 2 * node + 1] = level + 1
    return forest


def _by_value(rows: DataFrame, value: str, groups: tuple[str, ...] = ()) -> DataFrame:
    """Good and bad rows for each value, and before it in ascending order."""
    counts = rows.groupBy(*groups, value).agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad")
    )
    return preceding_sums(counts, [value], ["good", "bad"], groups)


def fit_threshold(scored: DataFrame) -> float:
    """The score to reject from: it keeps GOOD_KEPT of the good rows and tells best from there up.

    It lies halfway between the lowest known score to reject and the highest one to keep.
    Needs the columns score and quality.  Without good and bad rows nothing is rejected.
    """
    counts = _by_value(scored, "score")
    good, bad = counts.agg(F.sum("good"), F.sum("bad")).first()
    if not good or not bad:
        return float("inf")
    told = F.col("before_good") / good - F.col("before_bad") / bad
    tried = counts.where(F.col("before_good") >= GOOD_KEPT * good)
    best = tried.agg(F.max(F.struct(told.alias("told"), (-F.col("score")).alias("lowest"))).alias("best")).first()["best"]
    if not best:
        return float("inf")
    lowest = -best["lowest"]
    return (lowest + counts.where(F.col("score") < lowest).agg(F.max("score")).first()[0]) / 2


def telling_measures(labelled: DataFrame) -> np.ndarray:
    """The measures that differ clearly between good and bad rows; all of them if none does.

    Needs the COUNTS, the SHAPES and quality.
    """

    def values(quality: list, *counts: list) -> tuple:
        rows = _measures(counts)
        return np.tile(np.arange(MEASURES), len(rows)), rows.ravel(), np.repeat(quality, MEASURES)

    measured = map_batches(labelled.select("quality", *COUNTS, *SHAPES), values, "place int, value double, quality int")
    # Pairs in which the bad row has the greater value; equal values count half.
    above = F.sum(F.col("bad") * (F.col("before_good") + F.col("good") / 2))
    shares = _by_value(measured, "value", ("place",)).groupBy("place").agg(
        (above / F.nullif(F.sum("good") * F.sum("bad"), F.lit(0))).alias("share")
    )
    chosen = [row["place"] for row in shares.where(F.abs(F.col("share") - 0.5) >= TELLING).collect()]
    return np.array(sorted(chosen) or range(MEASURES))


def rule_outliers(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Rule statistics and verdict for each document.

    Needs doc_id and text in `documents`, and doc_id and quality (1 good, 0 bad) in
    `labels`; other columns are ignored.  Returns doc_id, the COUNTS, base_failed (fewer
    than 10 words, or over 20 % of words in repeated windows of five), outlier_score and
    kept.  Without good and bad labels no text is an outlier.  An empty table gives an
    empty result.
    """

    def count(doc_ids: list, texts: list) -> tuple:
        return doc_ids, *zip(*map(rule_counts, texts))

    columns = (*COUNTS, *SHAPES)
    counted = stored(
        map_batches(
            documents.select(F.col("doc_id").cast("long"), "text"), count,
            "doc_id long, " + ", ".join(f"{name} long" for name in columns),
        ).withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")),
        "rule-counts",
    )
    # The forest judges what the plain rules let pass, so it learns from that.
    passed = counted.where(~F.col("base_failed"))
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    labelled = stored(passed.join(known, "doc_id").select("quality", *columns), "labelled-counts")
    chosen = telling_measures(labelled)
    forest = grow_forest(passed, chosen)

    def score(quality: list, *counts: list) -> tuple:
        return quality, forest.scores(_measures(counts)[:, chosen])

    threshold = fit_threshold(map_batches(labelled, score, "quality int, score double"))

    def judge(doc_ids: list, failed: list, *counts: list) -> tuple:
        scores = forest.scores(_measures(counts)[:, chosen])
        return doc_ids, *counts[: len(COUNTS)], failed, scores, ~np.array(failed) & (scores < threshold)

    return map_batches(
        counted.select("doc_id", "base_failed", *columns), judge,
        "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS)
        + ", base_failed boolean, outlier_score double, kept boolean",
    )


def document_rule_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it is kept."""
    return rule_outliers(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels")))
