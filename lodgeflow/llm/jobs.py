"""Corpus jobs over a warehouse folder.

Each function reads whole tables of the folder (documents, labels or pages) and
returns one row for each of their rows, or for each piece of a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.common import documents
from lodgeflow.llm.exact_duplicates import duplicate_groups
from lodgeflow.llm.languages import held_out, identify_languages
from lodgeflow.llm.licenses import scan_licenses
from lodgeflow.llm.mixing import mix_sources
from lodgeflow.llm.near_duplicates import near_duplicate_groups
from lodgeflow.llm.packing import pack_sequences
from lodgeflow.llm.page_text import extract_main_text
from lodgeflow.llm.quality_rules import clean_documents
from lodgeflow.llm.quality_score import learn_classes, measure_texts, score_quality
from lodgeflow.llm.repetitions import collapse_repetitions
from lodgeflow.llm.secrets import find_secrets, learn_ratios
from lodgeflow.llm.spellings import group_spellings, word_counts
from lodgeflow.sources.tables import read_table


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of five words, directly or through others."""
    return near_duplicate_groups(documents(spark, folder), percent=85)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix_sources(documents(spark, folder))


def sequence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    return pack_sequences(documents(spark, folder)).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document, whether the quality rules keep it, and its text without common lines."""
    return clean_documents(documents(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical texts and the one of each that stays."""
    return duplicate_groups(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of those with a known one."""
    return identify_languages(documents(spark, folder))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return scan_licenses(documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labels of three quarters of them."""
    measured = measure_texts(documents(spark, folder))
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    classes = learn_classes(measured.where(~held_out(4, 2)).join(labels, "doc_id"))
    return score_quality(measured, classes).withColumn("held_out", held_out(4, 2))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The runs of each document: their number, the longest one, and digests of all runs and of what is left."""
    found = collapse_repetitions(docs)
    # Of the longest runs the first one counts, and of these the one with the shortest period.
    best = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("first"), (-r["period"]).alias("short"), r.alias("run")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.select("doc_id", "runs", best["run"].alias("best"), lines.alias("lines"), "text")
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{name}").alias(name) for name in ("start", "length", "period")],
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words that documents hold at least five times, each with the common form that it is a variant of."""
    return group_spellings(word_counts(docs))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of passwords, keys and tokens in each document, and how many of them patterns find."""
    docs = documents(spark, folder)
    found = find_secrets(docs, learn_ratios(docs))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(places(by_pattern).cast("binary"), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"),
    )
