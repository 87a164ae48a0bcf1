"""Near duplicates: tensored MinHash banding, with every link verified.

A text is the set of its distinct runs of five words (see `shingles`).  Two texts
are linked when the Jaccard similarity of their sets is 0.75 or more.

**Tensored keys.**  Banding with k hashes for each of L tables needs k * L
MinHash values for each text.  Here two small collections, A and B, hold 16 keys
of 3 MinHash values each, and a table key is a pair of one key from A and one from
B.  That gives 256 tables of 6 values from 96 MinHash values instead of 1,536.
Two texts with a similarity of exactly 0.75 share a table key with a probability of
99.97 %, and more alike texts with a higher one.

**Whole groups without pair tables.**  Texts with equal sets count as one.  Keys
that one text alone has are dropped before table keys are formed, so most texts
leave early.  Texts that share a key meet in one group, and groups with the same
members are compared once, exactly and on the full sets.  A comparison returns links that
connect what is alike, at most one for each text, and never the pairs themselves.

A group of more than 512 texts is dealt to blocks, and at first each block is compared with
itself only.  That connects large groups of copies at the cost of two rows for each text.
Then the texts outside a group's largest component are compared with all others of the
group, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.components import components
from playlens.llm.frames import hot_join, likely_in, map_batches, read_documents, stored
from playlens.llm.shingles import mix, text_shingles

SHINGLE_WORDS = 5
SIMILARITY = 75  # per cent
KEYS, VALUES_PER_KEY = 16, 3
BLOCK_TEXTS = 512
# Shingles that one step of a comparison looks at; bounds its memory.
COLUMNS_PER_STEP = 8192

_RANDOM = np.random.default_rng(7)
_FLIPS = _RANDOM.integers(0, 1 << 63, size=2 * KEYS * VALUES_PER_KEY, dtype=np.uint64)
_STEPS = _RANDOM.integers(0, 1 << 62, size=2 * KEYS * VALUES_PER_KEY, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhash_keys(sets: list[np.ndarray]) -> np.ndarray:
    """The keys of collections A and B for each set, which has one shingle at least."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    shingles = np.concatenate(sets)
    keys = np.zeros((len(sets), 2 * KEYS), dtype=np.uint64)
    for k, (flip, step) in enumerate(zip(_FLIPS, _STEPS)):
        lowest = np.minimum.reduceat((shingles ^ flip) * step, starts)
        column = k // VALUES_PER_KEY
        keys[:, column] = mix(keys[:, column] + lowest + np.uint64(column + 1))
    return keys


def _signatures(doc_ids: list, texts: list) -> tuple:
    sets = [text_shingles(text, SHINGLE_WORDS) for text in texts]
    filled = [k for k, found in enumerate(sets) if len(found)]
    keys: list = [None] * len(sets)
    names: list = [None] * len(sets)
    if filled:
        made = minhash_keys([sets[k] for k in filled]).view(np.int64)
        for k, row in zip(filled, made):
            # Two sums over differently scrambled shingles name the whole set.
            once = mix(sets[k])
            names[k] = np.array([once.sum(), mix(once ^ _FLIPS[0]).sum(), len(once)], dtype=np.uint64).tobytes()
            keys[k] = row
    return doc_ids, [len(found) for found in sets], names, [None if k is None else k[:KEYS] for k in keys], [
        None if k is None else k[KEYS:] for k in keys
    ]


def _alike(sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Links that connect all sets with the similarity: fewer than there are sets."""
    sizes = np.array([len(found) for found in sets], dtype=np.int64)
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if 100 * both >= similarity * (sizes.sum() - both) else []
    shingles = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    fresh = np.concatenate(([True], shingles[1:] != shingles[:-1]))
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    owners = owners[shared]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + COLUMNS_PER_STEP + 1, COLUMNS_PER_STEP))
    for start, stop in zip(edges[:-1], edges[1:]):
        if stop > start:
            held = np.zeros((len(sets), COLUMNS_PER_STEP), dtype=np.float32)
            held[owners[start:stop], column[start:stop] % COLUMNS_PER_STEP] = 1
            held = held[:, : column[stop - 1] % COLUMNS_PER_STEP + 1]
            common += held @ held.T
    linked = 100 * common >= similarity * (sizes[:, None] + sizes[None, :] - common)
    links, waiting = [], np.ones(len(sets), dtype=bool)
    for root in range(len(sets)):
        if waiting[root]:
            waiting[root] = False
            reached = [root]
            for node in reached:
                new = np.flatnonzero(linked[node] & waiting)
                waiting[new] = False
                reached.extend(new)
                links.extend((root, other) for other in new)
    return links


def _links_in_groups(similarity: int):
    """Compare the texts of each group; the rows of a group follow each other."""

    def compare(ids: list[int], found: list[bytes]) -> tuple[list, list]:
        order = np.argsort(ids, kind="stable")
        pairs = _alike([np.frombuffer(found[k], dtype=np.uint64) for k in order], similarity)
        return [ids[order[a]] for a, _ in pairs], [ids[order[b]] for _, b in pairs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, found = None, [], []
        low: list = []
        high: list = []
        for batch in batches:
            for group, doc_id, held in zip(*(column.to_pylist() for column in batch.columns)):
                if group != current:
                    if len(ids) > 1:
                        a, b = compare(ids, found)
                        low += a
                        high += b
                    current, ids, found = group, [], []
                ids.append(doc_id)
                found.append(held)
            yield pa.RecordBatch.from_pydict({"a": pa.array(low, pa.int64()), "b": pa.array(high, pa.int64())})
            low, high = [], []
        if len(ids) > 1:
            low, high = compare(ids, found)
            yield pa.RecordBatch.from_pydict({"a": pa.array(low, pa.int64()), "b": pa.array(high, pa.int64())})

    return run


def _crowded(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key another text has too."""
    shared = rows.groupBy(key).agg(F.count("*").alias("_texts")).where("_texts > 1").select(key)
    return rows.join(shared, key, "left_semi")


def shared_keys(signatures: DataFrame) -> DataFrame:
    """Texts that share table keys: `doc_id`, `key` and `texts`, the texts with that key.

    `signatures` has a doc_id for each different set, with its keys in a and b.  Of keys
    with the same texts one stays.
    """
    first = stored(_crowded(signatures.select("doc_id", F.explode("a").alias("key")), "key"), "first-keys")
    tables = first.join(signatures.select("doc_id", "b"), "doc_id").select(
        "doc_id", "key", F.explode("b").alias("second")
    ).select(
        "doc_id", "key", F.xxhash64("key", "second").alias("table")
    )
    members = stored(_crowded(tables, "table").select("doc_id", "key").distinct(), "shared-keys")
    named = members.groupBy("key").agg(
        F.count("*").alias("texts"),
        F.bit_xor(F.xxhash64("doc_id")).alias("name"),
        F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("second_name"),
    )
    groups = stored(named.groupBy("texts", "name", "second_name").agg(F.min("key").alias("key")), "groups")
    return stored(hot_join(members, groups.select("key", "texts"), "key", spread_by="doc_id"), "key-groups")


def _blocks(texts: str | Column) -> Column:
    return F.ceil((F.col(texts) if isinstance(texts, str) else texts) / BLOCK_TEXTS).cast("int")


def own_blocks(members: DataFrame) -> DataFrame:
    """The groups of the first round: `doc_id` and `group`, at most two for each text and key.

    A key of up to BLOCK_TEXTS texts is one group.  The texts of a larger one are dealt to
    blocks twice, so that texts which are alike get connected across blocks.
    """
    deals = F.explode(F.when(F.col("texts") > BLOCK_TEXTS, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    block = F.pmod(F.xxhash64("doc_id", F.col("deal") + 2), _blocks("texts"))
    return members.withColumn("deal", deals).select("doc_id", F.xxhash64("key", "deal", block).alias("group"))


def open_blocks(members: DataFrame, connected: DataFrame) -> DataFrame:
    """The groups of the second round: what large keys hold that is not connected yet.

    `connected` has node and component.  The texts in a key's largest component need no
    comparison with each other, so their blocks meet only those of the other texts.
    """
    placed = stored(
        members.where(F.col("texts") > BLOCK_TEXTS).join(connected, F.col("doc_id") == F.col("node"), "left").select(
            "doc_id", "key", F.coalesce("component", "doc_id").alias("component")
        ),
        "large-keys",
    )
    largest = placed.groupBy("key", "component").agg(F.count("*").alias("size")).groupBy("key").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"), F.max("size").alias("inside"), F.sum("size").alias("texts")
    ).where("inside < texts")
    outer, inner = _blocks(F.col("texts") - F.col("inside")), _blocks("inside")
    outside = F.col("component") != F.col("main")
    dealt = hot_join(placed, largest, "key", spread_by="doc_id").select(
        "doc_id", "key",
        F.when(outside, F.pmod(F.xxhash64("doc_id", F.lit(4)), outer)).otherwise(
            outer + F.pmod(F.xxhash64("doc_id", F.lit(4)), inner)
        ).alias("own"),
        F.explode(F.sequence(F.lit(0), F.when(outside, outer + inner).otherwise(outer) - 1)).alias("other"),
    )
    return dealt.where("own <> other").select(
        "doc_id", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group")
    )


def near_duplicates(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Needs the columns doc_id (a whole number) and text; others are ignored.
    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    reach, the document itself included) and kept (doc_id = component_id).

    A document without words is linked with nothing.  Rows that share a doc_id
    are one document to the links.  A row without a doc_id is linked with nothing,
    has no component and is kept.  An empty table gives an empty result.
    """
    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(
        map_batches(ids, _signatures, "doc_id long, n_shingles long, name binary, a array<long>, b array<long>"),
        "signatures",
    )
    sets = stored(
        signed.where("name is not null and doc_id is not null").groupBy("name").agg(
            F.min("doc_id").alias("doc_id"), F.any_value("a").alias("a"), F.any_value("b").alias("b")
        ),
        "different-sets",
    )
    members = shared_keys(sets)
    links = stored(_verified(ids, stored(own_blocks(members), "own-blocks"), similarity), "near-links").select("a", "b")
    if members.where(F.col("texts") > BLOCK_TEXTS).first() is not None:
        rest = stored(open_blocks(members, components(links)), "open-blocks")
        if rest.first() is not None:
            links = links.union(stored(_verified(ids, rest, similarity), "open-links"))
    # Equal sets under different texts of one doc_id join through that doc_id.
    linked = components(links)
    found = stored(
        sets.select("name", "doc_id").join(linked, F.col("doc_id") == F.col("node"), "left").select(
            "name", F.coalesce("component", "doc_id").alias("component")
        ),
        "components",
    )
    placed = hot_join(
        signed.select("doc_id", "n_shingles", "name"), found, "name", spread_by="doc_id", how="left"
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return placed.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _verified(documents: DataFrame, groups: DataFrame, similarity: int) -> DataFrame:
    """Links between texts of one group, on their full shingle sets."""
    wanted = groups.groupBy("doc_id").agg(F.collect_set("group").alias("groups"))

    def shingle(doc_ids: list, texts: list, named: list) -> tuple:
        rows = [
            (group, doc_id, held)
            for doc_id, text, own in zip(doc_ids, texts, named)
            for held in [text_shingles(text, SHINGLE_WORDS).tobytes()]
            if held
            for group in own
        ]
        return tuple(zip(*rows)) or ((), (), ())

    likely = stored(likely_in(documents, groups, "doc_id"), "likely-duplicates")
    held = map_batches(likely.join(wanted, "doc_id"), shingle, "group long, doc_id long, shingles binary")
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return held.repartition(parts, "group").sortWithinPartitions("group").mapInArrow(
        _links_in_groups(similarity), "a long, b long"
    )


def drop_near_duplicates(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The documents with one of each group of near duplicates, all columns as given."""
    dropped = near_duplicates(documents, similarity).where("not kept").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(read_documents(spark, data_dir))
