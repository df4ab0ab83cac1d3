"""Language identification by compression.

Each language has a dictionary of raw example text.  A text is compressed in
blocks with every dictionary, and the one that makes it smallest names its
language: text repeats the letter sequences of its own language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Bytes of example text in a dictionary, and about how many labelled texts they come from at most.
DICTIONARY_BYTES = 64_000
EXAMPLES = 200
#: A text is compressed in blocks of this many characters, so that all of it is measured
#: against the dictionary and not against its own beginning.
BLOCK_CHARS = 1024
LEVEL = 9
#: Smallest relative lead over the second language for a verdict to count as sure.
LEAST_MARGIN = 0.01
#: Steepness of the score over the relative lead.
SHARPNESS = 40.0

PREDICTIONS = "doc_id long, lang_pred string, score double, sure boolean"


def letters(text: str | None) -> str:
    """The lower-case words of a text with one space around each; empty without a letter."""
    words = re.sub(r"[\W\d_]+", " ", text or "").strip().lower()
    # Fractions and other numerals pass the pattern but are no letters.
    return f" {words} " if any(map(str.isalpha, words)) else ""


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Raw dictionaries by language from rows of (text, lang, doc_id) with a known language.

    At most about ``EXAMPLES`` texts of each language, chosen by hash, reach the
    driver; each gives its first characters, more of them where a language has few texts, so
    that the texts share a dictionary and fill it.  The language with most texts comes first.
    """
    part = F.floor(2 * DICTIONARY_BYTES / F.least("texts", F.lit(EXAMPLES))).cast("int")
    usable = labelled.where("lang is not null and length(text) > 0")
    known = usable.groupBy("lang").agg(F.count("*").alias("texts"))
    order = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000))
    chosen = usable.join(F.broadcast(known), "lang").where(order < F.lit(1_000_000 * EXAMPLES) / F.col("texts"))
    rows = chosen.select("lang", F.substring("text", F.lit(1), part).alias("text"), order.alias("o")).collect()
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda row: (row.lang, row.o, row.text)):
        texts.setdefault(row.lang, []).append(row.text)
    size = {row.lang: row.texts for row in known.collect()}
    return {
        lang: "".join(map(letters, texts[lang])).encode()[:DICTIONARY_BYTES]
        for lang in sorted(texts, key=lambda lang: (-size[lang], lang))
    }


def _predictions(batches: Iterator[pa.RecordBatch], dictionaries: dict[str, bytes]) -> Iterator[pa.RecordBatch]:
    names = list(dictionaries)
    compressors = []
    for name in names:
        words = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        compressors.append(
            zstandard.ZstdCompressor(dict_data=words, level=LEVEL, write_content_size=False, write_checksum=False)
        )
    for batch in batches:
        rows = []
        for doc_id, text in zip(*batch.columns, strict=True):
            rows.append((doc_id.as_py(), *_predict(text.as_py(), names, compressors)))
        columns = list(zip(*rows, strict=True)) or [()] * 4
        types = [pa.int64(), pa.string(), pa.float64(), pa.bool_()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "lang_pred", "score", "sure"]
        )


def _predict(text: str | None, names: list[str], compressors: list) -> tuple[str, float, bool]:
    text = letters(text)
    if not names or not text:
        return UNKNOWN, 0.0, False
    blocks = [text[k : k + BLOCK_CHARS].encode() for k in range(0, len(text), BLOCK_CHARS)]
    sizes = [sum(len(compressor.compress(block)) for block in blocks) for compressor in compressors]
    best = min(range(len(names)), key=sizes.__getitem__)
    second = min((size for k, size in enumerate(sizes) if k != best), default=2 * sizes[best])
    lead = (second - sizes[best]) / second
    return names[best], 1 - 0.5 ** (1 + SHARPNESS * lead), lead >= LEAST_MARGIN


def predict_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """(doc_id, lang_pred, score, sure) for each row of ``docs`` (doc_id, text).

    lang_pred is the language whose dictionary compresses the text best, the more
    common one of equals, and ``und`` for texts that are null or hold no letter.  The
    score runs from 0.5 for no lead to 1.  ``sure`` is false where the lead over the
    second language is narrow; callers that need certain labels reject those rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(partial(_predictions, dictionaries=dictionaries), PREDICTIONS)


def held_out(parts: int, part: int) -> Column:
    """Marks the documents whose crc32 of the doc_id, as text, leaves ``part`` when divided by ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Languages of all documents, learned from two thirds of them.

    Adds ``held_out`` to the columns of ``predict_languages``.  Held-out documents
    take no part in the dictionaries and so measure accuracy.
    """
    dictionaries = learn_dictionaries(docs.where(~held_out(3, 1)))
    return predict_languages(docs, dictionaries).withColumn("held_out", held_out(3, 1))
