"""Language identification that labels the spans of mixed-language texts.

A word's script narrows the languages that it can belong to.  Its letter trigrams
then give it a score for each of them.  The best sequence of languages over the
words of a text, in which each switch costs a penalty, gives the spans (Viterbi).
The text's language is the one that covers most of its letters.

Scores are learned from labelled texts.  Trigrams are counted in a fixed number of
hashed buckets, so the model has the same size for any corpus.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.frames import filter_batches, map_batches, read_documents

UNKNOWN = "und"
BUCKETS = 1 << 18
# Labelled texts that the model is fitted on, at most (in expectation).
FITTED_TEXTS = 20_000
SWITCH_PENALTY = 24.0
# A word moves the balance between two languages of its script by this much at most.
WORD_LIMIT = 8.0
# The score of a language that doesn't use a word's script: no switch is dear enough to accept it.
OTHER_SCRIPT = -1e6
# Languages use a script if at least this share of their letters is in it.
SCRIPT_SHARE = 0.01

# First code points of the scripts' ranges, with the script of each range.
SCRIPT_STARTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew",
    0x0600: "Arabic", 0x0700: "other", 0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "other",
    0x0B80: "Tamil", 0x0C00: "other", 0x0E00: "Thai", 0x0E80: "other", 0x10A0: "Georgian",
    0x1100: "Hangul", 0x1200: "other", 0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "other",
    0x3040: "Kana", 0x3100: "other", 0x3400: "Han", 0xA000: "other", 0xAC00: "Hangul",
    0xD7B0: "other", 0xF900: "Han", 0xFB00: "Latin", 0xFB1D: "Hebrew", 0xFB50: "Arabic",
    0xFE00: "other", 0x20000: "Han",
}
_STARTS = np.array(list(SCRIPT_STARTS))
_SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
_SCRIPT_OF_RANGE = np.array([_SCRIPTS.index(name) for name in SCRIPT_STARTS.values()])

_LETTER: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is none."""
    if not _LETTER:
        lower = (chr(point).lower() if chr(point).isalpha() else "" for point in range(sys.maxunicode + 1))
        _LETTER.append(np.array([ord(low[0]) if low else 0 for low in lower], dtype=np.uint32))
    return _LETTER[0]


@dataclass(frozen=True)
class Words:
    """The words of a text: runs of letters, as character positions, with their trigrams."""

    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    trigrams: np.ndarray  # one for each letter
    firsts: np.ndarray  # where each word's trigrams begin


def split_words(text: str | None) -> Words:
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = np.zeros(len(points) + 2, dtype=np.uint32)
    letters[1:-1] = _letters()[points]
    inside = letters > 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    mixed = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    trigrams = (mixed * np.uint32(0x27D4EB2F) >> np.uint32(14))[inside[1:-1]]
    sizes = ends - starts
    scripts = _SCRIPT_OF_RANGE[np.searchsorted(_STARTS, letters[starts + 1], side="right") - 1]
    return Words(starts, ends, scripts, trigrams, np.cumsum(sizes) - sizes)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # trigram bucket x language
    scripts: np.ndarray  # script x language: whether the language uses the script

    def word_scores(self, words: Words) -> np.ndarray:
        """For each word and language, how much better or worse it fits than on average."""
        found = np.add.reduceat(self.scores[words.trigrams], words.firsts, axis=0).astype(np.float64)
        usable = self.scripts[words.scripts]
        found = np.where(usable, found, -np.inf)
        best = found.max(axis=1, keepdims=True)
        known = np.isfinite(best)
        limited = np.maximum(found - np.where(known, best, 0), -WORD_LIMIT)
        # Words in a script that no language uses say nothing.
        return np.where(known, np.where(usable, limited, OTHER_SCRIPT), 0.0)

    def path(self, scores: np.ndarray, penalty: float) -> np.ndarray:
        """The best language for each word, when each switch costs the penalty."""
        whole = int(scores.sum(axis=0).argmax())
        gains = np.zeros((len(scores) + 1, len(self.languages)))
        np.cumsum(scores - scores[:, [whole]], axis=0, out=gains[1:])
        # If no stretch gains half a penalty by another language, no switch can pay.
        if (gains - np.minimum.accumulate(gains, axis=0)).max() <= penalty / 2:
            return np.full(len(scores), whole)
        current = [0.0] * len(self.languages)
        came_from = []
        for row in scores.tolist():
            best = max(current)
            source = current.index(best)
            switched = best - penalty
            came_from.append([k if value >= switched else source for k, value in enumerate(current)])
            current = [max(value, switched) + own for value, own in zip(current, row)]
        at = current.index(max(current))
        out = np.empty(len(scores), dtype=np.int64)
        for place in range(len(scores) - 1, -1, -1):
            out[place] = at
            at = came_from[place][at]
        return out

    def label(self, text: str | None, penalty: float = SWITCH_PENALTY) -> tuple[str, float, list[tuple]]:
        """The text's language, a score from 0 to 1, and its spans (start, end, language).

        The score is the share of letters in spans of that language, weighed by how
        clearly the words prefer it to the next best language.
        """
        words = split_words(text)
        if not len(words.starts) or not self.languages:
            return UNKNOWN, 0.0, []
        scores = self.word_scores(words)
        path = self.path(scores, penalty)
        sizes = words.ends - words.starts
        covered = np.bincount(path, weights=sizes, minlength=len(self.languages))
        main = int(covered.argmax())
        own = scores[path == main].sum(axis=0)
        margin = own[main] - max(np.delete(own, main), default=-np.inf)
        sure = 1.0 / (1.0 + float(np.exp(-min(margin, 50.0))))
        firsts = np.flatnonzero(np.diff(path, prepend=-1))
        lasts = np.append(firsts[1:], len(path)) - 1
        spans = [
            (int(words.starts[a]), int(words.ends[b]), self.languages[path[a]]) for a, b in zip(firsts, lasts)
        ]
        return self.languages[main], float(covered[main] / covered.sum()) * sure, spans

    def fit(self, text: str | None, penalty: float = SWITCH_PENALTY) -> float:
        """The share of letters in words that fit no language much better than that of their span.

        It does not depend on how many languages a text has.  Without any language to
        compare with, all words fit.  A text without letters gets 0.
        """
        words = split_words(text)
        if not len(words.starts):
            return 0.0
        if not self.languages:
            return 1.0
        scores = self.word_scores(words)
        path = self.path(scores, penalty)
        sizes = words.ends - words.starts
        return float(sizes[scores[np.arange(len(path)), path] > -WORD_LIMIT / 2].sum() / sizes.sum())


def _counts(langs: list, texts: list) -> tuple:
    """Trigrams, and letters by script (as negative buckets), counted for each language."""
    rows = []
    for lang in sorted(set(langs)):
        found = [split_words(text) for own, text in zip(langs, texts) if own == lang]
        seen = np.bincount(np.concatenate([words.trigrams for words in found]), minlength=BUCKETS)
        script = np.bincount(
            np.concatenate([words.scripts for words in found]),
            weights=np.concatenate([words.ends - words.starts for words in found]), minlength=len(_SCRIPTS),
        )
        rows += [(lang, int(k), int(seen[k])) for k in np.flatnonzero(seen)]
        rows += [(lang, -1 - int(k), int(script[k])) for k in np.flatnonzero(script)]
    return tuple(zip(*rows)) or ((), (), ())


def fit_languages(labelled: DataFrame, texts: int = FITTED_TEXTS) -> LanguageModel:
    """Learn trigram and script statistics from the columns text and lang.

    Rows without a text or a language are left out.  About `texts` rows are used,
    picked by a hash of the text; all of them if there are fewer.
    """
    usable = labelled.where("text is not null and lang is not null").select(F.col("lang").cast("string"), "text")
    share = min(1.0, texts / max(usable.count(), 1))
    picked = usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 32)) < int(share * (1 << 32)) + 1)
    rows = map_batches(picked, _counts, "lang string, bucket long, seen long").groupBy("lang", "bucket").agg(
        F.sum("seen").alias("seen")
    ).toArrow().to_pydict()
    languages = sorted(set(rows["lang"]))
    counts, scripts = np.zeros((BUCKETS, len(languages))), np.zeros((len(_SCRIPTS), len(languages)))
    place = {lang: k for k, lang in enumerate(languages)}
    for lang, bucket, seen in zip(rows["lang"], rows["bucket"], rows["seen"]):
        (counts if bucket >= 0 else scripts)[bucket if bucket >= 0 else -1 - bucket, place[lang]] = seen
    logs = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * BUCKETS)) if languages else counts
    if languages:
        logs = logs - logs.mean(axis=1, keepdims=True)
    return LanguageModel(
        languages, logs.astype(np.float32), scripts > SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    )


def label_languages(documents: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The language and language spans of whole texts.

    Needs the columns doc_id and text; others are ignored.  Returns doc_id,
    lang_pred, score (0 to 1) and spans, whose starts and ends are character
    positions.  A text that is null or has no letter gets `und`, 0 and no spans.  An
    empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # its size is fixed by BUCKETS

    def label(doc_ids: list, texts: list) -> tuple:
        found = [shared.value.label(text, penalty) for text in texts]
        spans = [[{"start": a, "end": b, "lang": lang} for a, b, lang in each] for _, _, each in found]
        return doc_ids, [lang for lang, _, _ in found], [score for _, score, _ in found], spans

    return map_batches(
        documents.select(F.col("doc_id").cast("long"), "text"), label,
        "doc_id long, lang_pred string, score double, spans array<struct<start: long, `end`: long, lang: string>>",
    )


def _third(doc_id: str = "doc_id"):
    """Which third of the documents a row belongs to; the second is held out from learning."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labels."""
    documents = read_documents(spark, data_dir)
    model = fit_languages(documents.where(_third() != 1))
    labelled = label_languages(documents, model)
    return labelled.select("doc_id", (_third() == 1).alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))


def drop_unknown_languages(documents: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents whose spans fit their languages, all columns as given.

    A text goes if it has no letter, or if most of it fits other languages better than
    those of its spans.  Texts in several languages stay.  If no document has a
    language to learn from, all texts with letters stay.
    """
    model = fit_languages(documents)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def clear(texts: pa.Array) -> list[bool]:
        return [shared.value.fit(text) >= least_score for text in texts.to_pylist()]

    return filter_batches(documents, clear, "text")
