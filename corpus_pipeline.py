"""From raw documents to packed training sequences, in five written stages.

Each stage takes the documents that the one before has kept, and all but the
last return documents in the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktable.llm.exact_copies import drop_exact_copies
from clicktable.llm.mixing import mix
from clicktable.llm.near_copies import drop_near_copies
from clicktable.llm.packing import pack
from clicktable.llm.quality import keep_good
from clicktable.session import staged
from clicktable.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 2048, every source having its part of each."""
    return pack(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_copies),
    ("near copies", drop_similar),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
