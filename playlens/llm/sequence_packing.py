"""Pack documents into as few training sequences as possible, with proven bounds.

Documents become pieces of at most `capacity` tokens.  The pieces are dealt to
parts of a few thousand, and each part packs its own by best-fit decreasing.
Dual-feasible functions give a lower bound for the number of sequences that a part
needs.  A part that meets its bound is certified.  Parts with a gap release their
emptiest sequences, exchange those pieces by a new deal, and pack them again, for
as long as that saves sequences.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.frames import map_batches, read_documents, stored
from playlens.llm.tokens import encoder, tokenizer_file

CAPACITY = 2048
END_ID = 0
PART_PIECES = 5000
EXCHANGES = 4
# Sequences that a part releases for each one above its bound.
RELEASED_PER_GAP = 16


def document_pieces(
    documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = True
) -> DataFrame:
    """The token pieces of each document: doc_id, piece, start, length, ids_crc32 and ids.

    A document's ids end with `end_id`; a null text is an empty document.  Longer
    documents are cut into pieces of `capacity` tokens, of which the first may be
    shorter.  `ids` holds little-endian unsigned 32-bit ids, or null if not asked for.
    """

    def cut(doc_ids: list, texts: list) -> tuple:
        end = np.array([end_id], dtype="<u4").tobytes()
        rows = []
        for doc_id, ids in zip(doc_ids, encoder(tokenizer).encode(texts)):
            ids += end
            total = len(ids) // 4
            start = 0
            for piece, stop in enumerate(range((total - 1) % capacity + 1, total + 1, capacity)):
                own = ids[4 * start : 4 * stop]
                rows.append((doc_id, piece, start, stop - start, zlib.crc32(own), own if with_ids else None))
                start = stop
        return tuple(zip(*rows))

    return map_batches(
        documents.select(F.col("doc_id").cast("long"), "text"), cut,
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary",
    )


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound for the number of sequences that the lengths need.

    It is the best of two families of dual-feasible functions.  One counts what is
    nearly full as full and leaves out what is small; the other rounds down to
    multiples of capacity / k.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1)
    number, tokens = np.cumsum(counts), np.cumsum(counts * sizes)
    small = np.arange(1, capacity // 2 + 1)
    full = number[-1] - number[capacity - small]
    between = tokens[capacity - small] - tokens[small - 1]
    best = max(-(-int(tokens[-1]) // capacity), int((full + -(-between // capacity)).max()))
    for k in range(1, 33):
        steps, exact = (k + 1) * sizes // capacity, (k + 1) * sizes % capacity == 0
        # In units of 1 / (k * capacity) of a sequence, to stay with whole numbers.
        value = np.where(exact, sizes * k, steps * capacity)
        best = max(best, -(-int((value * counts).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each length's sequence and offset, and the tokens in each sequence."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if a sequence has room for r tokens
    opened = 0
    for index, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = open_rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            own = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
        else:
            left, own = capacity, opened
            opened += 1
        sequence[index], offset[index] = own, capacity - left
        left -= length
        if left:
            room[left].append(own)
            open_rooms |= 1 << left
    return sequence, offset, np.bincount(sequence, weights=lengths, minlength=opened).astype(np.int64)


def _pack_part(capacity: int, turn: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        sequence, offset, held = best_fit(lengths, capacity)
        gap = len(held) - sequences_needed(lengths, capacity)
        released = np.zeros(len(held), dtype=bool)
        if gap > 0:
            loose = np.argsort(held, kind="stable")[: gap * RELEASED_PER_GAP]
            released[loose[held[loose] < capacity]] = True
        base = (turn << 56) + (int(rows["part"].iloc[0]) << 24)
        return pd.DataFrame({
            "row": rows["row"], "length": lengths, "sequence_id": base + sequence,
            "offset": offset, "released": released[sequence],
        })

    return pack


def _dealt(pieces: DataFrame, turn: int) -> DataFrame:
    """The rows (row, length) with a random part for each; a part holds about PART_PIECES rows."""
    parts = -(-pieces.count() // PART_PIECES) or 1
    return pieces.select("row", "length", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(parts)).alias("part"))


def _dealt_in_order(pieces: DataFrame) -> DataFrame:
    """The rows with a part for each PART_PIECES neighbours.

    The upper bits of `row` number partitions and the lower 33 the rows of each, as
    `monotonically_increasing_id` gives them.  Only one count for each partition is ordered.
    """
    placed = pieces.select(
        "row", "length", F.shiftright("row", 33).alias("stretch"), F.col("row").bitwiseAND((1 << 33) - 1).alias("place")
    )
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("stretch").agg(F.count("*").alias("size"))
    starts = sizes.select("stretch", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return placed.join(starts, "stretch").select(
        "row", "length", F.floor((F.col("before") + F.col("place")) / PART_PIECES).alias("part")
    )


def _packed(dealt: DataFrame, capacity: int, turn: int) -> DataFrame:
    """Pack the rows (row, length, part) part by part."""
    return stored(
        dealt.groupBy("part").applyInPandas(
            _pack_part(capacity, turn), "row long, length long, sequence_id long, offset long, released boolean"
        ),
        "packed",
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY, in_order: bool = False) -> DataFrame:
    """A sequence for each piece: `row`, `sequence_id` and `offset`.

    `pieces` has a unique `row` and a `length` from 1 to `capacity`.  The pieces of a
    sequence stand one after the other without gaps, from offset 0.

    With `in_order`, `row` comes from `monotonically_increasing_id`.  Neighbouring pieces then
    share sequences, and sequence IDs follow the order of the rows.  Only the pieces that
    are exchanged between parts leave their place; their sequences come last.
    """
    current, settled = _packed(_dealt_in_order(pieces) if in_order else _dealt(pieces, 0), capacity, 0), []
    for turn in range(1, EXCHANGES + 1):
        released = current.where("released")
        before = released.select(F.count_distinct("sequence_id")).first()[0]
        if before < 2:
            break
        again = _packed(_dealt(released, turn), capacity, turn)
        if again.select(F.count_distinct("sequence_id")).first()[0] >= before:
            break
        settled.append(current.where("not released"))
        current = again
    return reduce(DataFrame.union, [*settled, current]).select("row", "sequence_id", "offset")


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    with_ids: bool = True,
    in_order: bool = False,
) -> DataFrame:
    """The pieces of all documents with their place: the columns of `document_pieces`,
    and sequence_id and offset.

    Needs the columns doc_id and text; others are ignored.  Repeated rows and rows
    without a doc_id are packed like all others.  An empty table gives an empty result.
    With `in_order`, documents that stand near each other share sequences.
    """
    pieces = stored(
        document_pieces(documents, tokenizer, capacity, end_id, with_ids)
        .withColumn("row", F.monotonically_increasing_id()),
        "pieces",
    )
    return pieces.join(pack(pieces.select("row", "length"), capacity, in_order), "row").drop("row")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The training sequences themselves: sequence_id, n_tokens and ids, from pieces with ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    joined = F.expr("aggregate(parts, cast('' as binary), (all, part) -> concat(all, part.ids))")
    return placed.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("n_tokens")).select(
        "sequence_id", "n_tokens", joined.alias("ids")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in sequences of 2048 tokens."""
    placed = pack_documents(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), with_ids=False)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
