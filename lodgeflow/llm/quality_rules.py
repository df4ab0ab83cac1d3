"""Rejecting poor documents by counts and by lines that fill many documents of a host.

Two kinds of rules apply.  Counts within a document find texts that are too
short or repeat themselves.  Across documents, normalised lines are hashed and
the distinct documents of each host that hold them are counted; lines above the
limit are menus, notices and other frames.  They are removed, and a document that
consists mostly of them is depleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import WHITE_SPACE, rows_with_keys, same_row, split_words, store

LEAST_WORDS = 50
#: Percentage of words in repeated three-word windows above which a text is rejected.
MOST_REPEATED = 50
SYMBOLS = "#*$%&|<>"
WINDOW = 3
#: A line is removed if more distinct texts of its host hold it, however many texts the host has.
LINE_DOCUMENTS = 20
#: Percentage of its words that a document must keep when such lines are removed.
LEAST_LEFT = 50


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Replace ``words`` by ``n_repeat_words``: words in windows of three that occur twice or more.

    Windows are sorted by hash, next to their equals.  Each repeated window counts
    the words up to the next repeated one.  Every array is a column before lambdas
    look into it, so none is built again for each element.
    """
    last = F.size("words") - WINDOW
    windows = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]).alias("h"), i.alias("at")),
    )
    df = df.withColumn("windows", F.when(last > 0, F.sort_array(windows))).drop("words")

    def repeated(window: Column, k: Column) -> Column:
        before, after = F.get("windows", k - 1)["h"], F.get("windows", k + 1)["h"]
        return (window["h"] == before).eqNullSafe(True) | (window["h"] == after).eqNullSafe(True)

    places = F.sort_array(F.transform(F.filter("windows", repeated), lambda w: w["at"]))
    df = df.withColumn("places", places).drop("windows")
    steps = F.transform(
        "places", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("places", k + 1) - at, F.lit(WINDOW)))
    )
    total = F.aggregate(steps, F.lit(0), lambda a, b: a + b)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("places")


def _normalised(line: Column) -> Column:
    """Lower case, one space for white space, and 0 for every digit."""
    plain = F.translate(F.lower(line), "123456789", "000000000")
    return F.regexp_replace(F.btrim(plain, F.lit(WHITE_SPACE)), "[ \\t-\\r]+", " ")


def document_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source, text_hash, the counts of one pass over each text, and its distinct lines.

    ``lines`` holds a hash and the number of words of each distinct normalised line.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"), text, split_words(F.col("text")).alias("words")
    )
    full_lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    rows = _with_repeated_words(rows.withColumn("n_words", F.size("words").cast("long")))
    rows = rows.withColumn("full_lines", full_lines)
    lines = F.transform(
        "full_lines",
        lambda line: F.struct(
            F.xxhash64(_normalised(line)).alias("line"), F.regexp_count(line, F.lit("[^ \\t-\\r]+")).alias("words")
        ),
    )
    return rows.select(
        "doc_id", "source", "text_hash", "n_words",
        F.length(F.translate("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", lines.alias("lines"),
    )


def common_lines(counts: DataFrame) -> DataFrame:
    """(host, common, documents): lines that more distinct texts of a host hold than the limit allows.

    Copies of a text count once, so a text is not poor for having copies.
    """
    held = counts.select(F.col("source").alias("host"), "text_hash", F.explode("lines.line").alias("common")).distinct()
    return held.groupBy("host", "common").agg(F.count("*").alias("documents")).where(F.col("documents") > LINE_DOCUMENTS)


def _judged(docs: DataFrame) -> DataFrame:
    """The columns of ``judge_documents``, with source and ``common``, the hashes of the text's common lines."""
    counts = store(document_counts(docs), "document-counts")
    lines = store(common_lines(counts), "common-lines")
    held = counts.select("source", "text_hash", F.explode("lines.line").alias("line"))
    texts = (
        held.join(lines, F.col("source").eqNullSafe(F.col("host")) & (F.col("line") == F.col("common")))
        .groupBy("host", F.col("text_hash").alias("held_by")).agg(F.collect_set("common").alias("common"))
    )
    same_text = F.col("source").eqNullSafe(F.col("host")) & (F.col("text_hash") == F.col("held_by"))
    judged = counts.join(store(texts, "texts-with-common-lines"), same_text, "left")
    common = F.filter("lines", lambda held: F.array_contains("common", held["line"]))
    words = F.aggregate(common, F.lit(0), lambda total, held: total + held["words"])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = judged.withColumn("common_words", F.coalesce(words, F.lit(0)).cast("long")).withColumn("base_failed", failed)
    left = F.col("n_words") - F.col("common_words")
    return judged.select(
        "doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "common_words", (~F.col("base_failed") & (100 * left >= LEAST_LEFT * F.col("n_words"))).alias("kept"),
        "source", "common",
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each document.

    ``docs`` has doc_id, text and source, which names the host; null text counts as
    empty, and null is a host of its own.  One row is returned for each input row:
    doc_id, text_hash, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines equal to an earlier one), n_repeat_words, base_failed (too
    few words, or most of them repeated), common_words (words in lines that are too
    common at the host) and kept.  A document is rejected if base_failed holds or if
    common lines are more than half of it.
    """
    return _judged(docs).drop("source", "common")


def _with_clean_texts(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with its verdict and ``clean_text``, its text without common lines."""
    verdicts = store(_judged(docs).dropDuplicates(["doc_id", "text_hash", "source"]), "verdicts")
    same = same_row() & F.col("doc.source").eqNullSafe(F.col("source"))
    lines = F.filter(
        F.split("doc.text", "\n"), lambda line: ~F.array_contains("common", F.xxhash64(_normalised(line)))
    )
    text = F.when(F.col("common").isNull(), F.col("doc.text")).otherwise(F.array_join(lines, "\n"))
    return rows_with_keys(docs).join(verdicts, same).withColumn("clean_text", text)


def clean_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``judge_documents`` with ``text``: a kept text without its common lines, else null."""
    rows = _with_clean_texts(docs).withColumn("text", F.when(F.col("kept"), F.col("clean_text")))
    return rows.drop("doc", "row_id", "row_hash", "source", "common", "clean_text")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns; their texts have no common lines."""
    rows = _with_clean_texts(docs).where("kept")
    return rows.select(*[F.col("clean_text").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
