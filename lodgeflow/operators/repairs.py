"""Suggestions for codes that the catalogs lack, and templates of lines that no job reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.routing import POSITION, is_relevant_line

#: Leading characters of a hotel code that name its chain.
CHAIN_LETTERS = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _keys(kind: Column, code: Column) -> Column:
    """What two codes share if they may mean the same: the code, or what is left without one character or the chain.

    Codes that one inserted, removed or replaced character tells apart share a key.
    """
    without = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(code), F.lit(1))),
        lambda k: F.concat(F.substring(code, F.lit(1), k - 1), F.substring(code, k + 1, F.length(code))),
    )
    other_chain = F.when(kind == "hotel", F.array(F.concat(F.lit("chain of "), _behind_chain(code))))
    return F.array_distinct(F.concat(F.array(code), without, F.coalesce(other_chain, F.array().cast("array<string>"))))


def _behind_chain(code: Column) -> Column:
    return F.substring(code, F.lit(CHAIN_LETTERS + 1), F.length(code))


def code_repairs(used: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog codes that each unknown code probably means.

    ``used`` has kind, code and uses, ``catalog`` kind and code; both hold a code once.
    Suggested are codes of the same kind at most one edit away, ignoring the case of A to Z, and
    for hotels also those that differ in the chain only.  An unknown code without a
    suggestion gives one row with null.
    """
    unknown = used.join(catalog, ["kind", "code"], "left_anti")
    plain = F.translate("code", UPPER, LOWER).alias("plain")
    asked = unknown.select("kind", "code", plain).withColumn("key", F.explode(_keys(F.col("kind"), F.col("plain"))))
    known = catalog.select("kind", F.col("code").alias("suggestion"), plain.alias("known"))
    known = known.withColumn("key", F.explode(_keys(F.col("kind"), F.col("known"))))
    edited = F.levenshtein("plain", "known", 1) >= 0
    moved = (
        (F.col("kind") == "hotel") & (F.length("plain") == F.length("known"))
        & (_behind_chain(F.col("plain")) == _behind_chain(F.col("known")))
    )
    found = asked.join(known, ["kind", "key"]).where(edited | moved).select("kind", "code", "suggestion").distinct()
    return unknown.join(found, ["kind", "code"], "left").select("kind", "code", "suggestion", "uses")


def line_template(line: Column) -> Column:
    """The fixed words of a line.

    The correlation tag loses its content, quoted values are emptied except those of ``id`` and
    ``EchoToken``, and every other run of letters and digits with a digit becomes ``#``.
    """
    parts = F.split(F.regexp_replace(line, r"\[PFX:[^\]]*\]", "[PFX]"), '"', -1)

    def part(text: Column, k: Column) -> Column:
        before = F.get(parts, k - 1)
        quoted = (k % 2 == 1) & (k < F.size(parts) - 1)
        kept = before.endswith(" id=") | before.endswith(" EchoToken=")
        outside = F.regexp_replace(text, "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+", "#")
        return F.when(~quoted, outside).when(kept, text).otherwise("")

    return F.array_join(F.transform(parts, part), '"')


def line_templates(log: DataFrame) -> DataFrame:
    """Templates of the lines that the relevance filter drops: template, lines and one example.

    Positions are counted by a hash of their template, so copies of a row count once
    without a shuffle of the texts; examples are combined in each task.
    """
    rows = log.where(~is_relevant_line(F.col("line"))).select(*POSITION, "line", line_template(F.col("line")).alias("template"))
    kind = F.xxhash64("template").alias("kind")
    counts = rows.select(*POSITION, kind).distinct().groupBy("kind").agg(F.count("*").alias("lines"))
    examples = rows.groupBy("template").agg(F.min("line").alias("example")).withColumn("kind", kind)
    return examples.join(counts, "kind").select("template", "lines", "example")
