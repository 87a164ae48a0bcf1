"""Quality scores by co-training a text classifier and a metadata classifier.

Each document has two views: telling words and the style of its text, and its
metadata (source, language, length).  Each view has a naive Bayes classifier, which
is a table of weights that one aggregation gives.  In each round both classifiers
label the unlabelled documents that they are sure of, and the other one learns from
those labels too.  At the end each view's score is calibrated on the true labels,
and the sum of the calibrated evidence scores every document.

A document is good if it is labelled as of good quality and as not toxic.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.frames import map_batches, read_documents, stored
from playlens.llm.rule_outliers import rule_counts
from playlens.llm.shingles import text_bytes, word_hashes
from playlens.sources.tables import table_path

ROUNDS = 2
# A view lends a label to the other one if its own probability is beyond these.
SURE_GOOD, SURE_BAD = 0.995, 0.02
# Labelled documents that the telling words are picked from, at most (in expectation).
PICKING_TEXTS = 10_000
TELLING_WORDS = 4096
# A word is telling if its share differs between good and bad texts by this many deviations.
LEAST_DEVIATIONS = 4.0
SMOOTHING = 0.5
BINS = 200
# Sources and languages are told apart by a hash with this many values.
NAMES = 4096
STYLES, STYLE_STEPS = 7, 11
SIZES = 64

# Features are numbered from 0 in each view: telling words, then steps of style; and
# sources, then languages, then sizes.
TEXT_FEATURES = TELLING_WORDS + STYLES * STYLE_STEPS
METADATA_FEATURES = 2 * NAMES + SIZES

_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def letter_words(text: str | None) -> np.ndarray:
    """Hashes of the distinct words of a text, as runs of letters in either case."""
    data = text_bytes(text)
    edges = np.flatnonzero(np.diff(_WORD[data], prepend=False, append=False))
    return np.unique(word_hashes(data, edges[::2], edges[1::2]))


def telling_words(labelled: DataFrame) -> np.ndarray:
    """Hashes of the words that are much more common in good or in bad texts, sorted."""
    share = min(1.0, PICKING_TEXTS / max(labelled.count(), 1))
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < int(share * (1 << 32)) + 1)

    def count(texts: list, good: list) -> tuple:
        found = [letter_words(text) for text in texts]
        words, place = np.unique(np.concatenate(found), return_inverse=True)
        weights = np.repeat(np.array(good, dtype=np.float64), [len(own) for own in found])
        n_good = np.bincount(place, weights=weights, minlength=len(words)).astype(np.int64)
        return words.view(np.int64), np.bincount(place, minlength=len(words)), n_good

    totals = picked.agg(F.count("*"), F.sum("good")).first()
    texts, n_good = float(totals[0] or 0), float(totals[1] or 0)
    if not 0 < n_good < texts:
        return np.empty(0, dtype=np.uint64)
    seen = map_batches(picked.select("text", "good"), count, "word long, seen long, good long").groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum("good").alias("good")
    )
    usual = n_good / texts
    deviation = F.abs(F.col("good") - usual * F.col("seen")) / F.sqrt(F.col("seen") * F.lit(usual * (1 - usual)))
    best = seen.withColumn("deviation", deviation).where(F.col("deviation") >= LEAST_DEVIATIONS).orderBy(
        F.desc("deviation"), "word"
    ).limit(TELLING_WORDS)
    return np.sort(np.array([row["word"] for row in best.collect()], dtype=np.int64).view(np.uint64))


def _style(text: str | None) -> list[int]:
    """Coarse steps of the rule statistics that show the style of a text, as features."""
    words, chars, symbols, dup_lines, repeats, distinct, upper, _, marks, lines = rule_counts(text)
    per_word, per_char = max(words, 1), max(chars, 1)
    ratios = (
        chars / per_word / 12, symbols / per_word, dup_lines / max(lines, 1), repeats / per_word,
        distinct / per_word, upper / per_char, marks / per_word,
    )
    return [
        TELLING_WORDS + k * STYLE_STEPS + min(int(10 * value), STYLE_STEPS - 1) for k, value in enumerate(ratios)
    ]


def _name(value: str | None) -> int:
    return crc32(str(value).encode("utf-8", "surrogatepass")) % NAMES


def document_views(documents: DataFrame, words: np.ndarray) -> DataFrame:
    """Both views of each document as lists of features: doc_id, text_view, metadata_view."""
    shared = documents.sparkSession.sparkContext.broadcast(words)  # TELLING_WORDS entries at most

    def view(doc_ids: list, texts: list, sources: list, langs: list) -> tuple:
        shown = [
            [*np.flatnonzero(np.isin(shared.value, letter_words(text), assume_unique=True)).tolist(), *_style(text)]
            for text in texts
        ]
        about = [
            [_name(source), NAMES + _name(lang), 2 * NAMES + len(text or "").bit_length()]
            for source, lang, text in zip(sources, langs, texts)
        ]
        return doc_ids, shown, about

    return map_batches(
        documents.select(
            F.col("doc_id").cast("long"), "text", F.col("source").cast("string"), F.col("lang").cast("string")
        ),
        view, "doc_id long, text_view array<int>, metadata_view array<int>",
    )


@dataclass(frozen=True)
class View:
    """A classifier over one view: feature weights, then a calibration of their sum."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def evidence(self, documents: list[list[int]]) -> np.ndarray:
        """Calibrated log odds that each document is good, given its features (one at least)."""
        features, owners = _flat(documents)
        return self.slope * np.bincount(owners, weights=self.weights[features], minlength=len(documents)) + self.shift


def _flat(documents: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All features of the documents in one array, and the place of the document that has each."""
    sizes = np.fromiter(map(len, documents), dtype=np.int64, count=len(documents))
    return np.fromiter(chain.from_iterable(documents), dtype=np.int64, count=sizes.sum()), np.repeat(
        np.arange(len(documents)), sizes
    )


def _lent(good: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """The true labels; where there is none (NaN), the one that the other view is sure of."""
    sure = np.where(evidence > np.log(SURE_GOOD / (1 - SURE_GOOD)), 1.0, np.nan)
    sure = np.where(evidence < np.log(SURE_BAD / (1 - SURE_BAD)), 0.0, sure)
    return np.where(np.isnan(good), sure, good)


def _tallied(views: DataFrame, values: Callable[..., tuple]) -> dict[str, np.ndarray]:
    """How often each value of a view comes with a good label, and with any: view, value, good, seen.

    `values` gets good, text_view and metadata_view of a batch.  It returns the values and
    labels of the text view, then those of the metadata view.  They are counted in each
    batch, and the totals have one row for each different value.
    """

    def count(good: list, shown: list, about: list) -> tuple:
        found = []
        for view, (own, labels) in enumerate(values(np.array(good, dtype=np.float64), shown, about)):
            kinds, place = np.unique(own, return_inverse=True)
            n_good = np.bincount(place, weights=labels, minlength=len(kinds)).astype(np.int64)
            found.append((np.full(len(kinds), view), kinds, n_good, np.bincount(place, minlength=len(kinds))))
        return tuple(map(np.concatenate, zip(*found)))

    counted = map_batches(
        views.select("good", "text_view", "metadata_view"), count, "view long, value long, good long, seen long"
    ).groupBy("view", "value").agg(F.sum("good").alias("good"), F.sum("seen").alias("seen")).toArrow()
    return {name: counted[name].to_numpy() for name in counted.column_names}


def _labelled_features(documents: list[list[int]], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature of the labelled documents with its label, and -1 once for each document."""
    features, owners = _flat([[-1, *own] for own in documents])
    known = ~np.isnan(labels[owners])
    return features[known], labels[owners[known]]


def _learned(views: DataFrame, text: View, metadata: View) -> tuple[View, View]:
    """Both classifiers of the next round: naive Bayes, then calibrated on the true labels."""
    shared = views.sparkSession.sparkContext.broadcast((text, metadata))

    def features(good: np.ndarray, shown: list, about: list) -> tuple:
        by_text, by_metadata = shared.value
        return (
            _labelled_features(shown, _lent(good, by_metadata.evidence(about))),
            _labelled_features(about, _lent(good, by_text.evidence(shown))),
        )

    counts = _tallied(views, features)
    plain = []
    for view, size in enumerate((TEXT_FEATURES, METADATA_FEATURES)):
        own = counts["view"] == view
        good, seen = np.zeros(size + 1), np.zeros(size + 1)  # the last one counts the documents
        good[counts["value"][own]], seen[counts["value"][own]] = counts["good"][own], counts["seen"][own]
        bad = seen - good
        weights = np.log((good + SMOOTHING) / (good[-1] + 2 * SMOOTHING)) - np.log(
            (bad + SMOOTHING) / (bad[-1] + 2 * SMOOTHING)
        )
        plain.append(View(np.where(seen > 0, weights, 0.0)[:-1]))
    return _calibrated(views.where("good is not null"), *plain)


def _calibrated(labelled: DataFrame, text: View, metadata: View) -> tuple[View, View]:
    """Fit slope and shift of each view by logistic regression on its binned evidence."""
    shared = labelled.sparkSession.sparkContext.broadcast((text, metadata))

    def bins(good: np.ndarray, shown: list, about: list) -> tuple:
        return tuple(
            (np.rint(2 * np.clip(view.evidence(own), -BINS / 4, BINS / 4)).astype(np.int64), good)
            for view, own in zip(shared.value, (shown, about))
        )

    counts = _tallied(labelled, bins)
    fitted = []
    for place, view in enumerate((text, metadata)):
        own = counts["view"] == place
        fitted.append(
            View(view.weights, *_logistic(counts["value"][own] / 2, counts["good"][own], counts["seen"][own]))
            if own.any() else view
        )
    return fitted[0], fitted[1]


def _logistic(evidence: np.ndarray, good: np.ndarray, seen: np.ndarray) -> tuple[float, float]:
    """Slope (0 or more) and shift that turn evidence into log odds, by Newton steps."""
    # One made-up good and bad document in the middle keep the fit finite.
    x = np.column_stack([np.append(evidence, 0.0), np.ones(len(evidence) + 1)])
    good, seen = np.append(good, 1.0), np.append(seen, 2.0)
    fit = np.array([0.0, np.log(good.sum() / max(seen.sum() - good.sum(), 0.5))])
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ fit, -30, 30)))
        gradient = x.T @ (good - seen * p) - 1e-3 * fit
        curvature = (x * (seen * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        fit += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return max(float(fit[0]), 0.0), float(fit[1])


def cotrained_scores(documents: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Score every document for quality.

    Needs doc_id, text, source and lang in `documents`, and doc_id, quality and toxic in
    `labels`; other columns are ignored.  Returns doc_id, score (0 to 1, the probability
    that the document is good), text_score and metadata_score (of each view alone) and
    kept (score of 0.5 or more).

    Labels with a null part are left out, and a document with several labels counts as
    good only if all say so.  Without labels every score is 0.5 or more.  Null and empty
    texts have no words, and their style and metadata decide.  An empty table gives an
    empty result.
    """
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("long")
    known = labels.select(F.col("doc_id").cast("long"), good.alias("good")).where(
        "good is not null and doc_id is not null"
    ).groupBy("doc_id").agg(F.min("good").alias("good"))
    words = telling_words(documents.select("doc_id", "text").join(known, "doc_id"))
    views = stored(document_views(documents, words).join(known, "doc_id", "left"), "document-views")
    text, metadata = View(np.zeros(TEXT_FEATURES)), View(np.zeros(METADATA_FEATURES))
    # The first classifiers are sure of nothing, so the next ones learn from true labels alone.
    for _ in range(rounds + 1):
        text, metadata = _learned(views, text, metadata)
    n_good, n_all = known.agg(F.coalesce(F.sum("good"), F.lit(0)), F.count("*")).first()
    usual = float(np.log((n_good + SMOOTHING) / (n_all - n_good + SMOOTHING)))
    shared = views.sparkSession.sparkContext.broadcast((text, metadata))

    def score(doc_ids: list, shown: list, about: list) -> tuple:
        by_text, by_metadata = shared.value
        evidence = by_text.evidence(shown), by_metadata.evidence(about)
        # Both views count the usual share of good documents; the sum counts it once.
        together = evidence[0] + evidence[1] - usual
        return doc_ids, *(1.0 / (1.0 + np.exp(-odds)) for odds in (together, *evidence)), together >= 0

    return map_batches(
        views.select("doc_id", "text_view", "metadata_view"), score,
        "doc_id long, score double, text_score double, metadata_score double, kept boolean",
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones."""
    return cotrained_scores(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels")))
