"""Exact similarity join of texts by word n-grams, with signature trees.

A text is the set of its distinct runs of four words (see `shingles`).  Two texts are
linked when the Jaccard similarity of their sets reaches the threshold.

**Meeting.**  Two linked sets of given sizes differ in a bounded number of shingles.  A
hash deals the shingles to more parts than that, so linked sets agree in whole parts.
Sets that agree in a part meet in a group.  A passage that many texts share fills no part,
so it brings no texts together.  Up to PARTS parts are used.  Sets of up to about 170
shingles have no more, and every linked pair meets.  For larger sets the chance that a pair
right at the threshold agrees in none of them is under 1 in 100 million.

**Signature trees.**  In a group, each set is a bitmap of its shingles.  Eight sets that are
likely alike form a node, eight nodes the next one, and so on.  A node has the combined
bitmap of its sets and their range of sizes.  The tree is compared with itself from the top:
two nodes are followed down only if the overlap that their bitmaps and sizes allow would be
enough for a link.

**Two rounds.**  The first round takes for each set its most promising partner only.  After
these are checked on the full sets, most of what is alike is connected.  The second round
takes all pairs left that are not connected yet.  So large groups of near copies never turn
into tables of all their pairs, and no connection is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.components import components
from playlens.llm.frames import hot_join, map_batches, read_documents, stored
from playlens.llm.shingles import mix, text_shingles

SHINGLE_WORDS = 4
SIMILARITY = 85  # per cent
PARTS = 40
FAN_OUT = 8
BLOCK_TEXTS = 2048
# Bitmap words that one step of a comparison reads; bounds its memory.
WORDS_PER_STEP = 1 << 20
# Documents are filtered by a broadcast list of at most so many ids (about 32 MB).
BROADCAST_IDS = 1_000_000


@cache
def _size_classes(similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest size of each class, and the most shingles in which linked sets up to it differ.

    Sizes of linked sets lie in the same class or in neighbouring ones.
    """
    lowest, differences = [1], []
    while lowest[-1] < 1 << 40:
        following = max(lowest[-1] * 3 // 2, lowest[-1] * 100 // similarity) + 1
        differences.append(2 * (following - 1) * (100 - similarity) // (100 + similarity))
        lowest.append(following)
    return np.array(lowest[:-1]), np.array(differences)


def part_keys(shingles: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """A key for each part of the set; linked sets have a key in common."""
    lowest, differences = _size_classes(similarity)
    own = int(np.searchsorted(lowest, len(shingles), side="right")) - 1
    keys = []
    for size_class in (own, own + 1):
        if size_class > own and 100 * len(shingles) < similarity * lowest[size_class]:
            continue
        most = int(differences[size_class])
        if most == 0:
            continue  # only equal sets are linked
        # Linked sets agree in `spare` parts and one more, so up to `spare` empty ones can be left out.
        spare = 2 + most // 16
        parts = most + 1 + spare
        part = shingles % np.uint64(parts)
        used = min(parts, PARTS)
        inside = part < used
        sums = np.zeros(used, dtype=np.uint64)
        np.add.at(sums, part[inside].astype(np.int64), mix(shingles[inside]))
        filled = np.bincount(part[inside].astype(np.int64), minlength=used) > 0
        key = mix(sums + mix(np.arange(used, dtype=np.uint64) + np.uint64(size_class << 32)))
        keys.append(key if parts == used and used - filled.sum() > spare else key[filled])
    return np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit for each shingle, in 4 to 8 times as many bits as there are shingles."""
    bits = max(64, 1 << (4 * len(shingles) - 1).bit_length())
    held = np.zeros(bits, dtype=np.uint8)
    held[(shingles >> np.uint64(20)) & np.uint64(bits - 1)] = 1
    return np.packbits(held, bitorder="little").view(np.uint64)


def _signatures(similarity: int) -> Callable:
    def sign(doc_ids: list, texts: list) -> tuple:
        sizes, names, nearby, keys, bits = [], [], [], [], []
        for text in texts:
            found = text_shingles(text, SHINGLE_WORDS)
            sizes.append(len(found))
            if not len(found):
                names.append(None), nearby.append(None), keys.append(None), bits.append(None)
                continue
            once = mix(found)
            names.append(np.array([once.sum(), mix(~once).sum(), len(found)], dtype=np.uint64).tobytes())
            # Sets that are alike often share their smallest value, so it puts them side by side.
            nearby.append(int(once.min() >> np.uint64(1)))
            keys.append(part_keys(found, similarity).view(np.int64))
            bits.append(bitmap(found).tobytes())
        return doc_ids, sizes, names, nearby, keys, bits

    return sign


class SignatureTree:
    """Bitmaps, sizes and components of sets, combined eight by eight up to the top."""

    def __init__(self, bitmaps: list[np.ndarray], sizes: np.ndarray, groups: np.ndarray) -> None:
        width = min(len(each) for each in bitmaps)
        # Narrow bitmaps: every bit goes where it would stand in a shorter one.
        bits = np.stack([np.bitwise_or.reduce(each.reshape(-1, width), axis=0) for each in bitmaps])
        extra = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, sizes, sizes, extra, groups, groups)]
        while len(bits) > FAN_OUT:
            bits, low, high, extra, first, last = self.levels[-1]
            cut = np.arange(0, len(bits), FAN_OUT)
            bits = np.bitwise_or.reduceat(bits, cut, axis=0)
            self.levels.append((
                bits, np.minimum.reduceat(low, cut), np.maximum.reduceat(high, cut), np.maximum.reduceat(extra, cut),
                np.minimum.reduceat(first, cut), np.maximum.reduceat(last, cut),
            ))

    def _possible(self, level: int, one: np.ndarray, other: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs of nodes can hold a link, and the largest overlap that they allow."""
        bits, low, high, extra, first, last = self.levels[level]
        # Shingles that share a bit are counted as one by the bitmaps, so they are added.
        overlap = np.bitwise_count(bits[one] & bits[other]).sum(axis=1, dtype=np.int64) + np.minimum(extra[one], extra[other])
        overlap = np.minimum(overlap, np.minimum(high[one], high[other]))
        enough = (100 + similarity) * overlap >= similarity * (low[one] + low[other])
        connected = (first[one] == last[one]) & (first[one] == first[other]) & (first[other] == last[other])
        return enough & ~connected, overlap

    def pairs(self, similarity: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs of sets in different groups that may be linked, with the largest possible overlap."""
        step = max(1, WORDS_PER_STEP // (self.levels[0][0].shape[1] * FAN_OUT**2))
        top = len(self.levels) - 1
        one, other = np.triu_indices(len(self.levels[top][0]), k=0 if top else 1)
        waiting = [(top, one, other)]
        while waiting:
            level, one, other = waiting.pop()
            fits, overlap = self._possible(level, one, other, similarity)
            one, other = one[fits], other[fits]
            if level == 0:
                yield one, other, overlap[fits]
                continue
            nodes = len(self.levels[level - 1][0])
            child = np.arange(FAN_OUT)
            for start in range(0, len(one), step):
                a = (one[start : start + step, None, None] * FAN_OUT + child[:, None] + 0 * child).ravel()
                b = (other[start : start + step, None, None] * FAN_OUT + child + 0 * child[:, None]).ravel()
                real = (b < nodes) & ((a < b) if level == 1 else (a <= b))
                waiting.append((level - 1, a[real], b[real]))


def _best_partners(tree: SignatureTree, sizes: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the earlier set with the largest possible similarity, if one may be linked."""
    best, partner = np.zeros(len(sizes)), np.full(len(sizes), -1)
    for one, other, overlap in tree.pairs(similarity):
        score = overlap / (sizes[one] + sizes[other] - overlap)
        order = np.argsort(score, kind="stable")
        one, other, score = one[order], other[order], score[order]
        last = len(other) - 1 - np.unique(other[::-1], return_index=True)[1]
        last = last[score[last] > best[other[last]]]
        best[other[last]], partner[other[last]] = score[last], one[last]
    found = np.flatnonzero(partner >= 0)
    return partner[found], found


def _compare_groups(similarity: int, best_only: bool) -> Callable:
    """Pairs of sets that may be linked; the rows of a group follow each other."""

    def compare(rows: list[tuple]) -> tuple[list, list]:
        ids, sizes, groups, bits = zip(*rows)
        sizes = np.array(sizes, dtype=np.int64)
        tree = SignatureTree([np.frombuffer(each, dtype=np.uint64) for each in bits], sizes, np.array(groups, dtype=np.int64))
        if best_only:
            found = [_best_partners(tree, sizes, similarity)]
        else:
            found = [(one, other) for one, other, _ in tree.pairs(similarity)]
        return [ids[k] for one, _ in found for k in one], [ids[k] for _, other in found for k in other]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []

        def finished(a: list, b: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

        for batch in batches:
            low, high = [], []
            for group, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if group != current:
                    if len(rows) > 1:
                        a, b = compare(rows)
                        low += a
                        high += b
                    current, rows = group, []
                rows.append(row)
            yield finished(low, high)
        if len(rows) > 1:
            yield finished(*compare(rows))

    return run


def _meetings(sets: DataFrame) -> DataFrame:
    """Which sets meet: `doc_id`, `key` and `texts`, the sets with that key.

    Keys of a single set are left out, and of keys with the same sets one stays.
    """
    keys = sets.select("doc_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    members = stored(keys.join(shared.select("key"), "key", "left_semi").distinct(), "shared-parts")
    named = members.groupBy("key").agg(
        F.count("*").alias("texts"),
        F.bit_xor(F.xxhash64("doc_id")).alias("name"),
        F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("second_name"),
    )
    groups = stored(named.groupBy("texts", "name", "second_name").agg(F.min("key").alias("key")), "part-groups")
    return stored(hot_join(members, groups.select("key", "texts"), "key", spread_by="doc_id"), "meetings")


def _candidates(meetings: DataFrame, sets: DataFrame, similarity: int, best_only: bool) -> DataFrame:
    """Pairs of sets that may be linked, from the trees of all groups.

    `meetings` has doc_id, key, texts and component.  A group of more than BLOCK_TEXTS sets is
    dealt to blocks.  With `best_only` a block is compared with itself, else with all blocks.
    """
    blocks = F.ceil(F.col("texts") / BLOCK_TEXTS).cast("int")
    dealt = meetings.withColumn("own", F.pmod(F.xxhash64("doc_id", "key"), blocks).cast("int"))
    if best_only:
        placed = dealt.withColumn("group", F.xxhash64("key", "own"))
    else:
        placed = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).where(
            (blocks == 1) | (F.col("own") != F.col("other"))
        ).withColumn("group", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    signed = placed.select("doc_id", "group", "component").join(sets.select("doc_id", "size", "nearby", "bits"), "doc_id")
    return signed.select("group", "doc_id", "size", "component", "bits", "nearby").repartition(parts, "group").sortWithinPartitions(
        "group", "nearby"
    ).drop("nearby").mapInArrow(_compare_groups(similarity, best_only), "a long, b long").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _linked(documents: DataFrame, pairs: DataFrame, similarity: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair-documents")
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    texts = stored(documents.join(wanted, "doc_id", "left_semi"), "pair-texts")

    def check(a: list, b: list, one: list, other: list) -> tuple:
        kept = []
        for k, (text, second) in enumerate(zip(one, other)):
            first, last = text_shingles(text, SHINGLE_WORDS), text_shingles(second, SHINGLE_WORDS)
            both = len(np.intersect1d(first, last, assume_unique=True))
            if 100 * both >= similarity * (len(first) + len(last) - both):
                kept.append(k)
        return [a[k] for k in kept], [b[k] for k in kept]

    ends = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("one")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b"
    )
    return map_batches(ends.select("a", "b", "one", "other"), check, "a long, b long")


def similar_texts(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The group of linked texts that each document belongs to.

    Needs doc_id (a whole number) and text; other columns are ignored.  Returns doc_id,
    n_shingles and component_id, the smallest doc_id that links reach, the document itself
    included.  `similarity` is a percentage from 50 on.

    A text with fewer than four words has them all as its only shingle.  A document without
    words is linked with nothing.  Rows that share a doc_id are one document to the links.  A
    row without a doc_id is linked with nothing and has no component.  An empty table gives
    an empty result.
    """
    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(
        map_batches(
            ids, _signatures(similarity),
            "doc_id long, size long, name binary, nearby long, keys array<long>, bits binary",
        ),
        "set-signatures",
    )
    sets = stored(
        signed.where("name is not null and doc_id is not null").groupBy("name").agg(
            F.min("doc_id").alias("doc_id"),
            *(F.any_value(column).alias(column) for column in ("size", "nearby", "keys", "bits")),
        ),
        "different-sets",
    )
    meetings = _meetings(sets)
    likely = stored(
        _candidates(meetings.withColumn("component", F.col("doc_id")), sets, similarity, best_only=True), "likely-pairs"
    )
    links = stored(_linked(ids, likely, similarity), "likely-links")

    # Groups that are connected as a whole by now are done.
    joined = stored(components(links), "joined-sets")
    placed = stored(
        meetings.join(joined, F.col("doc_id") == F.col("node"), "left").select(
            "doc_id", "key", "texts", F.coalesce("component", "doc_id").alias("component")
        ),
        "placed-meetings",
    )
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_pairs = _candidates(placed.join(apart.select("key"), "key", "left_semi"), sets, similarity, best_only=False)
    untried = stored(open_pairs.join(likely, ["a", "b"], "left_anti"), "open-pairs")
    links = links.union(stored(_linked(ids, untried, similarity), "open-links"))

    linked = components(links)
    found = stored(
        sets.select("name", "doc_id").join(linked, F.col("doc_id") == F.col("node"), "left").select(
            "name", F.coalesce("component", "doc_id").alias("component")
        ),
        "set-components",
    )
    return hot_join(signed.select("doc_id", "size", "name"), found, "name", spread_by="doc_id", how="left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of texts that share 85 % of their four-word runs."""
    return similar_texts(read_documents(spark, data_dir))
