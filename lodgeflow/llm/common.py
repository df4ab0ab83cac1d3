"""Helpers shared by the corpus operators: table readers, stored steps and word rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.sources.scratch import scratch_dir
from lodgeflow.sources.tables import read_table

#: Characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The copy cuts the lineage, so a lost executor costs no more than the step
    that was running.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def split_words(text: Column) -> Column:
    """Array of the words of ``text``: maximal runs without white space; null text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[ \\t-\\r]+")
    )


def rows_with_keys(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as column ``doc``, with ``row_id`` (its doc_id) and ``row_hash`` (of its text).

    Packing the row away keeps extra columns from clashing with those of a join.
    """
    return docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("row_id"), F.xxhash64("text").alias("row_hash")
    )


def same_row() -> Column:
    """Joins ``rows_with_keys`` with results that hold doc_id and text_hash."""
    return F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_hash") == F.col("text_hash"))


def without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id and text_hash are in ``gone``.

    The keys are stored first, so Spark knows their size: it sends them to every
    task below its broadcast threshold, and shuffles the texts only beyond it.
    """
    gone = store(gone.select("doc_id", "text_hash").distinct(), "rejected-rows")
    return rows_with_keys(docs).join(gone, same_row(), "left_anti").select("doc.*")
