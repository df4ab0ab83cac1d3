"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed number of bytes.  Blocks that occur more
than once are sorted and numbered, so equal blocks get equal integers and
different blocks never do.  Adjacent names are then named as pairs, again and
again, until each document has a single name.  No step trusts a hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import store

BLOCK_BYTES = 4096


def _name_repeated(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the values that occur in two or more rows, each with an integer ``name``.

    Copies are combined before the shuffle.  The names are fixed by writing them.
    """
    repeated = rows.groupBy(*columns).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return store(
        repeated.sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id()),
        "block-names",
    )


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents with identical texts; the one with the largest doc_id stays.

    ``docs`` has doc_id (long) and text; null text counts as empty.  One row is
    returned for each input row: doc_id, keep_id (doc_id of the row that stays),
    group_size, kept and text_sha256.  Of rows repeated with the same doc_id and
    text exactly one is kept.  A null doc_id ranks below all others.

    A document with a block that occurs nowhere else has no duplicate and needs no
    further naming.
    """
    body = F.coalesce("text", F.lit("")).cast("binary")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), body.alias("body"))
    last = F.floor((F.greatest(F.length("body"), F.lit(1)) - 1) / BLOCK_BYTES).cast("int")
    place = F.explode(F.sequence(F.lit(0), last)).alias("place")
    block = F.substring("body", F.col("place") * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)).alias("block")

    names = _name_repeated(docs.select("body", place).select(block), ["block"])
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    rows = numbered.select("row", "doc_id", "body", (last + 1).alias("blocks"), place).select(
        "row", "doc_id", "blocks", "place", block, F.when(F.col("place") == 0, F.sha2("body", 256)).alias("sha")
    )
    named = store(rows.join(names, "block", "left").drop("block"), "named-blocks")

    heads = named.where("place = 0").select("row", "doc_id", "blocks", "sha", "name")
    single = heads.where("blocks = 1").select("row", "blocks", "name")
    whole = named.where("blocks > 1").groupBy("row").agg(F.count("name").alias("k"), F.max("blocks").alias("m"))
    parts = named.join(whole.where("k = m").select("row"), "row", "left_semi").select("row", "blocks", "place", "name")
    identities = single.where("name is not null").unionByName(_name_documents(parts))

    groups = identities.join(heads.select("row", "doc_id"), "row")
    best = store(
        groups.groupBy("blocks", "name").agg(
            F.max(F.struct("doc_id", "row")).alias("best"), F.count("*").alias("group_size")
        ).where("group_size > 1"), "duplicate-groups",
    )
    found = identities.join(best, ["blocks", "name"]).select("row", "best", "group_size")
    return heads.join(found, "row", "left").select(
        "doc_id",
        F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("best").isNull() | (F.col("best.row") == F.col("row"))).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def _name_documents(parts: DataFrame) -> DataFrame:
    """(row, blocks, name): one name for each document all of whose blocks are named.

    Each step names adjacent pairs and so halves the places; an odd last block is
    paired with nothing.  A pair that occurs once shows that its document has no
    duplicate, which ends its naming.
    """
    done = parts.where("false").select("row", "blocks", "name")
    longest = parts.agg(F.max("blocks")).first()[0] or 0
    covered = 1
    while covered < longest:
        covered *= 2
        at = F.col("place") % 2
        pairs = parts.groupBy("row", "blocks", F.shiftright("place", 1).alias("place")).agg(
            F.max(F.when(at == 0, F.col("name"))).alias("a"),
            F.coalesce(F.max(F.when(at == 1, F.col("name"))), F.lit(-1)).alias("b"),
        )
        pairs = store(pairs, "block-pairs")
        names = _name_repeated(pairs, ["blocks", "a", "b"])
        named = store(pairs.join(names, ["blocks", "a", "b"], "left").select(*parts.columns), "named-pairs")
        parts = named.join(named.where("name is null").select("row").distinct(), "row", "left_anti")
        done = done.union(parts.where(F.col("blocks") <= covered).select("row", "blocks", "name"))
        parts = parts.where(F.col("blocks") > covered)
    return done


def _short(sha: Column) -> Column:
    """The first 60 bits of a hexadecimal digest as a number."""
    return F.conv(F.substring(sha, 1, 15), 16, 10).cast("long")


def duplicate_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, stays) of the rows that duplicates make superfluous, digest being that of their text.

    ``stays`` marks rows repeated with one doc_id and text, of which one remains.  The table is
    stored and narrow: Spark knows its size and sends it to all tasks as long as possible, so that no texts move.
    """
    groups = duplicate_groups(docs).where("group_size > 1")
    # Rows repeated with one doc_id and text share a key with the row of them that stays.
    keys = groups.groupBy("doc_id", _short(F.col("text_sha256")).alias("digest")).agg(
        F.max("kept").alias("stays"), F.count("*").alias("n")
    )
    return store(keys.where("n > 1 or not stays").drop("n"), "duplicate-rows")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of identical texts, the one with the largest doc_id, with all its columns."""
    keys = duplicate_rows(docs)
    rows = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"),
        _short(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("sha"),
    )
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("sha") == F.col("digest"))
    left = rows.join(keys, same, "left_anti")
    repeated = keys.where("stays")
    if not repeated.isEmpty():
        left = left.union(rows.join(repeated, same, "left_semi").dropDuplicates(["id", "sha"]))
    return left.select("doc.*")
