"""Prepare a text corpus for training: five stages, each a function of the documents.

    python corpus_pipeline.py /path/to/tables /path/to/result

Each stage takes (spark, documents, data_dir) and returns what it keeps.  Every result
is written as Parquet to the shared scratch folder and read again by the next stage,
so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from playlens.llm.exact_duplicates import drop_exact_duplicates
from playlens.llm.frames import read_documents, stored
from playlens.llm.language_spans import drop_unknown_languages
from playlens.llm.near_duplicates import drop_near_duplicates
from playlens.llm.sequence_packing import pack_documents
from playlens.llm.source_mixing import mixed_documents
from playlens.llm.tokens import tokenizer_file


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose words fit the languages of their spans."""
    return drop_unknown_languages(docs)


def keep_different_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, the one with the smallest doc_id."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, those of small sources up to 1.5 times on average, in training order."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in training sequences that keep the mixture."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=False, in_order=True)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_different_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed corpus: every stage applied to the documents of a data folder."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
