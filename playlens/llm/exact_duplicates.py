"""Exact duplicates: merge sorted runs of text digests up a tree.

Each partition of the documents reduces its rows to a run with one entry for
each different text: the digest, the smallest (or largest) identifier and the
number of rows.  Runs then merge in rounds.  A round joins groups of `fan_in`
neighbouring runs, so the number of rounds is the logarithm of the number of
partitions.  An entry that reaches a merge comes from one run, so a text shared
by a third of all rows never meets more than `fan_in` entries of itself, and the
entries of one merge are spread over tasks by digest.  A merge is verified: it
joins entries only if their full SHA-256 and their length in bytes both agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.frames import hot_join, read_documents, stored

FAN_IN = 16


def _first(keep: str) -> Column:
    """The identifier that stays; rows without one stay only among themselves."""
    if keep == "largest":
        return F.max(F.struct("doc_id", "row"))
    if keep == "smallest":
        low = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row"))
        return F.struct(low["doc_id"].alias("doc_id"), low["row"].alias("row"))
    raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")


def merge_runs(rows: DataFrame, keep: str = "smallest", fan_in: int = FAN_IN) -> DataFrame:
    """One entry for each digest: the identifier that stays and the group's size.

    `rows` has the columns doc_id, row (unique), run (the number of the
    partition that the row came from), digest and n_bytes.
    """
    entries = rows.groupBy("run", "digest", "n_bytes").agg(_first(keep).alias("first"), F.count("*").alias("size"))
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        members = entries.select(
            F.floor(F.col("run") / fan_in).cast("int").alias("run"),
            "digest", "n_bytes", "first.doc_id", "first.row", "size",
        )
        entries = members.groupBy("run", "digest", "n_bytes").agg(
            _first(keep).alias("first"), F.sum("size").alias("size")
        )
        runs = -(-runs // fan_in)
    return entries.select(
        "digest", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"),
        F.col("size").alias("group_size"),
    )


def exact_duplicates(documents: DataFrame, keep: str = "smallest", fan_in: int = FAN_IN) -> DataFrame:
    """For each row, which row of the same text stays.

    Needs the columns doc_id and text; others are ignored.  Returns doc_id,
    keep_id, group_size, kept and text_sha256 (lower-case hex).  A null text
    counts as empty.  Of rows with the same text and the same doc_id exactly one
    is kept.  A row without a doc_id is kept only if no row of its text has one.
    An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        documents.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.spark_partition_id().alias("run"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("n_bytes"),
        ),
        "digests",
    )
    groups = stored(merge_runs(rows, keep, fan_in), "digest-groups")
    return hot_join(rows, groups, "digest", spread_by="row").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """The documents with one row for each different text, all columns as given."""
    digest = "_digest"
    while digest in documents.columns:
        digest += "_"
    kept = exact_duplicates(documents, keep).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_kept_digest")
    )
    signed = documents.withColumn(digest, F.sha2(F.coalesce(F.col("text"), F.lit("")), 256))
    same = signed["doc_id"].eqNullSafe(kept["_id"]) & (signed[digest] == kept["_kept_digest"])
    # Rows repeated as a whole match the same kept row; one of them stays.
    return signed.join(kept, same, "left_semi").dropDuplicates(["doc_id", digest]).drop(digest)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the row of its text that stays, the one with the largest doc_id."""
    return exact_duplicates(read_documents(spark, data_dir), keep="largest")


EXACT_DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
