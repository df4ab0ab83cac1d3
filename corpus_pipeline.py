"""From raw documents to packed training sequences.

Poor documents go first, so that later stages compare and count fewer texts;
then exact and near copies; what is left is mixed by source and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.llm.common import documents, store
from lodgeflow.llm.exact_duplicates import drop_duplicates
from lodgeflow.llm.mixing import mixed_documents
from lodgeflow.llm.near_duplicates import drop_near_duplicates
from lodgeflow.llm.packing import pack_sequences
from lodgeflow.llm.quality_rules import good_documents


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep, without the common lines of their hosts."""
    return good_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of identical texts."""
    return drop_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of tokenised documents with their ids and places in training sequences."""
    return pack_sequences(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", keep_distinct),
    ("near duplicates", keep_dissimilar),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a warehouse folder; each one's result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
