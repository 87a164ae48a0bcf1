"""Temperature mixing: give each source a target share of the training tokens.

A source with the share p of all tokens gets the weight p^a, normalised.  An
exponent of 1 keeps the shares as they are and 0 makes them equal.  The exponent
is found by interval search for a target: either the entropy of the weights, or
the most passes over any source.  The token budget is the smallest in which every
document appears at least once.

The weights are then realised as blocks.  Each source is a series of passes, each
a fresh permutation of its documents, cut where the source's budget ends.  Every
block takes the same fraction of every source's budget, so each block has the
target mixture.

A document's place in a pass is a hash between 0 and 1.  Token sums over the slots
of that range turn token budgets into cut points for each source, and each
document then finds its blocks on its own.  Documents are never shuffled, and a
source with a third of all rows is no heavier than others.  Budgets are met to
within the tokens of one slot, 1/4096 of a pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.frames import read_documents, stored

# Words count as tokens: runs of anything but the space and 0x09-0x0D.
WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 4096
BLOCKS = 64
# No source is read more than this many times when another is read once.
MAX_PASSES = 1.5
# Exponents that one pass over the sources tries, and how often the interval is narrowed.
CANDIDATES, NARROWINGS = 32, 6


def _measure(exponent: float, entropy: bool) -> Column:
    """The entropy of the weights, or the most passes over a source, for an exponent."""
    if entropy:
        raw = F.pow("share", F.lit(exponent))
        return F.log(F.sum(raw)) - F.lit(exponent) * F.sum(raw * F.log("share")) / F.sum(raw)
    passes = F.pow("share", F.lit(exponent - 1.0))
    return F.max(passes) / F.min(passes)


def mixing_exponent(shares: DataFrame, entropy: float | None = None, max_passes: float | None = None) -> float:
    """The largest exponent from 0 to 1 that reaches an entropy, or the smallest that keeps to a pass limit.

    `shares` has one row for each source with its positive token share.  Both
    measures fall as the exponent grows.  A target outside their range gives the
    nearest end of the range.
    """
    if (entropy is None) == (max_passes is None):
        raise ValueError("name either a target entropy or a limit of passes")
    target = entropy if entropy is not None else max_passes
    low, high = 0.0, 1.0
    for narrowing in range(NARROWINGS):
        tried = [low + (high - low) * k / CANDIDATES for k in range(CANDIDATES + 1)]
        found = shares.agg(*[_measure(a, entropy is not None).alias(f"at_{k}") for k, a in enumerate(tried)]).first()
        above = [k for k, value in enumerate(found) if value is not None and value >= target]
        if not above and narrowing == 0:
            return 0.0
        edge = above[-1] if above else 0
        low, high = tried[edge], tried[min(edge + 1, CANDIDATES)]
    return low if entropy is not None else high


def _place(key: Column, turn: Column, seed: int) -> Column:
    """A repeatable number from 0 up to 1 for a document in one pass."""
    return F.pmod(F.xxhash64(key, turn, F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def source_plan(
    counted: DataFrame,
    entropy: float | None = None,
    max_passes: float | None = None,
    blocks: int = BLOCKS,
    seed: int = 1,
) -> DataFrame:
    """One row for each source: its tokens, weight, budget, and where its blocks end.

    `counted` has the columns source (not null), key and tokens.  `ends` holds
    one position for each block: the pass plus the place in it.
    """
    totals = stored(counted.groupBy("source").agg(F.sum("tokens").alias("total")), "source-tokens")
    worded = totals.where("total > 0")
    corpus = float(worded.agg(F.sum("total")).first()[0] or 1)
    share = F.col("total") / F.lit(corpus)
    exponent = mixing_exponent(worded.select(share.alias("share")), entropy, max_passes)
    raw = F.pow(share, F.lit(exponent))
    norm, scale = worded.agg(F.sum(raw), F.max(F.col("total") / raw)).first()
    budgets = worded.select(
        "source", "total", (raw / F.lit(norm or 1.0)).alias("weight"),
        F.greatest(F.col("total").cast("double"), raw * F.lit(scale or 0.0)).alias("budget"),
    )
    turns = F.sequence(F.lit(0), F.ceil(F.round(F.col("budget") / F.col("total"), 9)).cast("int") - 1)
    passes = counted.join(budgets.select("source", "total", "budget"), "source").select(
        "source", "key", "tokens", F.explode(turns).alias("turn")
    )
    slots = passes.groupBy(
        "source", "turn", F.floor(_place(F.col("key"), F.col("turn"), seed) * SLOTS).cast("int").alias("slot")
    ).agg(F.sum("tokens").alias("held")).where("held > 0")
    earlier = Window.partitionBy("source").orderBy("turn", "slot").rowsBetween(Window.unboundedPreceding, -1)
    running = slots.withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0))).join(budgets, "source")
    step = F.col("budget") / blocks
    first = F.floor(F.col("before") / step) + 1
    last = F.least(F.floor((F.col("before") + F.col("held")) / step), F.lit(blocks))
    cuts = running.where(first <= last).select(
        "source", "turn", "slot", "before", "held", step.alias("step"), F.explode(F.sequence(first, last)).alias("block")
    ).select(
        "source", "block",
        (F.col("turn") + (F.col("slot") + (F.col("block") * F.col("step") - F.col("before")) / F.col("held")) / SLOTS)
        .alias("end"),
    )
    ends = cuts.groupBy("source").agg(F.array_sort(F.collect_list("end")).alias("ends"))
    even = F.array(*[F.lit((k + 1.0) / blocks) for k in range(blocks)])
    return totals.select("source").join(budgets, "source", "left").join(ends, "source", "left").select(
        "source",
        F.coalesce("total", F.lit(0)).alias("total"),
        F.coalesce("weight", F.lit(0.0)).alias("weight"),
        F.coalesce("budget", F.lit(0.0)).alias("budget"),
        F.coalesce("ends", even).alias("ends"),
    )


def mix_sources(
    documents: DataFrame,
    entropy: float | None = None,
    max_passes: float | None = None,
    blocks: int = BLOCKS,
    seed: int = 1,
) -> DataFrame:
    """Every appearance of a document in the mixture.

    Needs the columns doc_id, text and source.  Returns `document` (the row as
    given, as one struct), weight (of its source), pass and block (from 0), and
    place: rows sorted by block and place are in training order.

    Every row appears at least once.  A null source is a source of its own.  A
    source without any word has the weight 0 and appears once.  Rows repeated as a
    whole stand beside each other.  An empty table gives an empty result.
    """
    named = documents.select(
        F.struct("*").alias("document"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source"),
        F.xxhash64("doc_id", "text").alias("key"),
    )
    tokens = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    counted = stored(
        documents.select(
            F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source"),
            F.xxhash64("doc_id", "text").alias("key"),
            tokens.alias("tokens"),
        ),
        "document-tokens",
    )
    plan = stored(source_plan(counted, entropy, max_passes, blocks, seed), "source-plan")
    last = F.element_at("ends", -1)
    appearing = named.join(plan.select("source", "weight", "ends"), "source").select(
        "document", "weight", "ends", "key",
        F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(last).cast("int") - 1, F.lit(0)))).alias("pass"),
    )
    at = F.col("pass") + _place(F.col("key"), F.col("pass"), seed)
    # The first pass is whole by definition of the budget, whatever rounding says.
    inside = appearing.withColumn("at", at).where((F.col("pass") == 0) | (F.col("at") < last))
    block = F.least(F.size(F.filter("ends", lambda end: end <= F.col("at"))), F.lit(blocks - 1))
    return inside.select(
        "document", "weight", "pass", block.alias("block"),
        F.xxhash64("key", "pass", F.lit(seed), F.lit("place")).alias("place"),
    )


def mixed_documents(documents: DataFrame, max_passes: float = MAX_PASSES) -> DataFrame:
    """The documents repeated as the mixture asks, with the columns as given, in training order.

    Rows are sorted by block and place, and each partition holds a stretch of that order.
    So every longer stretch of a written result has the target mixture.
    """
    mixed = mix_sources(documents, max_passes=max_passes)
    ordered = mixed.repartitionByRange("block", "place").sortWithinPartitions("block", "place")
    return ordered.select(*[F.col("document")[name].alias(name) for name in documents.columns])


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document stands in a mixture that reads no source over 1.5 times as often as another."""
    mixed = mix_sources(read_documents(spark, data_dir), max_passes=MAX_PASSES)
    return mixed.select(
        "document.doc_id", "document.source", "weight", "pass", "block", "place"
    )
