"""Token ids in a compact table: fixed-width bit packing with block offsets.

A token table is a folder of Parquet files with one row for each block of
consecutive documents, in ascending doc_id order:

    part, block      the place of the block: parts follow each other, and blocks in them
    first            ids that the part holds before the block
    bits             bits for each id, the fewest that the vocabulary needs
    doc_ids, ends    the documents of the block, and where each ends, in ids
    payload          the ids, lowest bit first, without gaps

Every id has the same width, so the id at place i of a block starts at bit i * bits.
One document can be unpacked without the rest, and whole blocks unpack with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.frames import map_batches, read_documents
from playlens.llm.tokens import encoder, tokenizer_file
from playlens.session import new_scratch_dir

END_ID = 1
# A block is closed once it holds this many ids, so only one long document makes it longer.
BLOCK_IDS = 1 << 16
ENCODED_TEXTS = 256

_BLOCKS = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("bits", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("payload", pa.binary()),
])


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """The lowest `bits` bits of each id, one after the other."""
    wide = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little").reshape(-1, 32)
    return np.packbits(wide[:, :bits], bitorder="little").tobytes()


def unpack_ids(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from place `start` up to `stop` of a payload."""
    first = start * bits // 8
    held = np.frombuffer(payload, dtype=np.uint8)[first : -(-stop * bits // 8)]
    skipped = start * bits - 8 * first
    found = np.unpackbits(held, bitorder="little")[skipped : skipped + (stop - start) * bits]
    wide = np.zeros((stop - start, 32), dtype=np.uint8)
    wide[:, :bits] = found.reshape(-1, bits)
    return np.packbits(wide, bitorder="little").view("<u4")


def write_token_table(documents: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode whole texts and write them as a new token table at `path`.

    Needs the columns doc_id and text; others are ignored.  `end_id` is added to each
    document.  A null text is an empty document.  Rows that share a doc_id stand
    beside each other in a repeatable order, and rows without one come first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        own = encoder(tokenizer)
        bits = max(own.tokenizer.get_vocab_size() - 1, end_id, 1).bit_length()
        end = np.array([end_id], dtype="<u4").tobytes()
        block, first, doc_ids, ends, held = 0, 0, [], [], []

        def closed() -> pa.RecordBatch:
            payload = pack_ids(np.frombuffer(b"".join(held), dtype="<u4"), bits)
            row = [part, block, first, bits, doc_ids, ends, payload]
            return pa.RecordBatch.from_arrays(
                [pa.array([value], type=field.type) for value, field in zip(row, _BLOCKS)], schema=_BLOCKS
            )

        for batch in batches:
            for start in range(0, batch.num_rows, ENCODED_TEXTS):
                ids, texts = (column.to_pylist() for column in batch.slice(start, ENCODED_TEXTS).columns)
                for doc_id, encoded in zip(ids, own.encode(texts)):
                    held.append(encoded + end)
                    doc_ids.append(doc_id)
                    ends.append((ends[-1] if ends else 0) + len(held[-1]) // 4)
                    if ends[-1] >= BLOCK_IDS:
                        yield closed()
                        block, first, doc_ids, ends, held = block + 1, first + ends[-1], [], [], []
        if doc_ids:
            yield closed()

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(
        run, "part int, block int, first long, bits int, doc_ids array<long>, ends array<long>, payload binary"
    ).write.option("compression", "zstd").parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table: doc_id, start (ids of all documents before it),
    n_tokens, ids (little-endian unsigned 32-bit) and ids_crc32."""

    def unpack(parts: list, firsts: list, bits: list, doc_ids: list, ends: list, payloads: list) -> tuple:
        rows = []
        for part, first, width, own, stops, payload in zip(parts, firsts, bits, doc_ids, ends, payloads):
            ids = unpack_ids(payload, width, 0, stops[-1]).tobytes()
            for doc_id, start, stop in zip(own, [0, *stops], stops):
                held = ids[4 * start : 4 * stop]
                rows.append((part, doc_id, first + start, stop - start, held, zlib.crc32(held)))
        return tuple(zip(*rows))

    blocks = spark.read.parquet(path)
    documents = map_batches(
        blocks.select("part", "first", "bits", "doc_ids", "ends", "payload"), unpack,
        "part int, doc_id long, place long, n_tokens long, ids binary, ids_crc32 long",
    )
    # One row for each file of the table.
    totals = blocks.groupBy("part").agg(F.max(F.col("first") + F.element_at("ends", -1)).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return documents.join(offsets, "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids", "ids_crc32"
    )


def read_document_ids(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document, without unpacking others: one array for each row with the doc_id."""
    rows = spark.read.parquet(path).where(F.array_contains("doc_ids", doc_id)).orderBy("part", "block").collect()
    return [
        unpack_ids(row["payload"], row["bits"], start, stop)
        for row in rows
        for held, start, stop in zip(row["doc_ids"], [0, *row["ends"]], row["ends"])
        if held == doc_id
    ]


def document_token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document to a token table and report what reading it back gives."""
    path = new_scratch_dir(spark, "token-table")
    write_token_table(read_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), path)
    return read_token_table(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")
