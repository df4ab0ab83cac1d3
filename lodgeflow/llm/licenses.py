"""License scans by diagonal voting.

Every run of three words in a document is joined with the places where license
wording holds the same run.  Places that belong to one quotation have the same
distance between document and wording, a diagonal.  Votes are counted by
diagonal; one that covers enough of the wording is a span of its own.  Of the others,
neighbouring diagonals, which an inserted or missing word sets apart, are merged, and
the span counts if it covers enough of the wording.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.common import store
from lodgeflow.llm.license_texts import LICENSE_PHRASES, LICENSE_TEXTS

GRAM = 3
#: Diagonals this close belong to one quotation: so many words may be inserted or missing at a place.
NEAR = 3
#: Share of a wording's runs that a span must hold.
LEAST_COVER = 0.8
#: Not part of a word: every ASCII character but letters and digits.
WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def license_words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(lower, F.lit(WORD), 0)


def _grams(words: str) -> Column:
    """(place, hash) of each run of ``GRAM`` words in the array column ``words``."""
    last = F.size(words) - GRAM
    runs = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(i.alias("place"), F.xxhash64(*[F.get(words, i + k) for k in range(GRAM)]).alias("gram")),
    )
    return F.when(last >= 0, runs)


def license_spans(docs: DataFrame, texts: tuple[tuple[str, str], ...] = LICENSE_TEXTS) -> DataFrame:
    """Quoted license wording: doc_id, text_hash, label, wording, first_word, last_word and cover.

    ``docs`` has doc_id, text_hash and words (array).  ``cover`` is the share of the
    wording's runs found in the span.  The wordings are a short list, so their
    runs are sent to every task and only matching places are shuffled.
    """
    spark = docs.sparkSession
    wordings = spark.createDataFrame(
        [(k, label, text) for k, (label, text) in enumerate(texts)], "wording int, label string, text string"
    ).withColumn("words", license_words(F.col("text")))
    runs = wordings.select("wording", "label", (F.size("words") - GRAM + 1).alias("runs"), F.explode(_grams("words")).alias("run"))
    runs = runs.select("wording", "label", "runs", F.col("run.place").alias("at"), F.col("run.gram").alias("known"))
    places = docs.select("doc_id", "text_hash", F.explode(_grams("words")).alias("run"))
    hits = places.join(F.broadcast(runs), F.col("run.gram") == F.col("known"))
    votes = hits.groupBy(
        "doc_id", "text_hash", "wording", "label", "runs", (F.col("run.place") - F.col("at")).alias("diagonal")
    ).agg(
        F.collect_set("at").alias("found"), F.min("run.place").alias("start"), F.max("run.place").alias("stop")
    )
    # Repeats of a short wording lie on near diagonals, so whole ones are not merged.
    votes = votes.withColumn("whole", F.size("found") >= LEAST_COVER * F.col("runs"))
    order = Window.partitionBy("doc_id", "text_hash", "wording", "whole").orderBy("diagonal")
    apart = F.col("whole") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > NEAR, F.lit(True))
    spans = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
    merged = spans.groupBy("doc_id", "text_hash", "wording", "label", "runs", "whole", "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"),
        F.min("start").alias("first_word"), (F.max("stop") + GRAM - 1).alias("last_word"),
    )
    cover = F.col("found") / F.col("runs")
    short = F.col("last_word") - F.col("first_word") < 2 * (F.col("runs") + GRAM)
    return merged.where((cover >= LEAST_COVER) & short).select(
        "doc_id", "text_hash", "label", "wording", "first_word", "last_word", cover.alias("cover")
    )


def _phrase_places(phrase: str) -> Column:
    """Places in the array column ``words`` where the words of ``phrase`` stand together."""
    parts = phrase.split()
    places = F.sequence(F.lit(0), F.greatest(F.size("words") - len(parts), F.lit(0)))

    def here(i: Column) -> Column:
        found = F.get("words", i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & (F.get("words", i + k) == part)
        return found.eqNullSafe(True)

    # Most documents lack the words; a look at each word once is then all that is done.
    return F.when(F.array_contains("words", parts[0]) & F.array_contains("words", parts[-1]), F.filter(places, here))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses that each document names or quotes.

    ``docs`` has doc_id and text; null text counts as empty.  One row is returned
    for each input row: doc_id, text_hash, n_words, n_base (places of license
    phrases), first_word and last_word (the smallest and the largest of those
    places, counted from 0, or null), base_labels (of the phrases), labels (of
    phrases and quoted wording; distinct, sorted, joined by commas) and score (the
    best cover of a quoted wording; at least 0.5 with a phrase, else 0).
    """
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), license_words(F.col("text")).alias("words"))
    quoted = license_spans(words).groupBy("doc_id", "text_hash").agg(
        F.collect_set("label").alias("quoted"), F.max("cover").alias("cover")
    )
    quoted = store(quoted, "license-labels").withColumnsRenamed({"doc_id": "quoted_id", "text_hash": "quoted_hash"})
    named = words.select("*", *[_phrase_places(phrase).alias(f"p{k}") for k, (phrase, _) in enumerate(LICENSE_PHRASES)])
    places = F.flatten(F.array(*[F.coalesce(f"p{k}", F.array().cast("array<int>")) for k in range(len(LICENSE_PHRASES))]))
    labels = F.array_compact(
        F.array(*[F.when(F.size(f"p{k}") > 0, label) for k, (_, label) in enumerate(LICENSE_PHRASES)])
    )
    base = named.select("doc_id", "text_hash", F.size("words").alias("n"), places.alias("places"), labels.alias("named"))
    same = F.col("doc_id").eqNullSafe(F.col("quoted_id")) & (F.col("text_hash") == F.col("quoted_hash"))
    everything = F.array_union("named", F.coalesce("quoted", F.array().cast("array<string>")))
    phrase_score = F.when(F.size("places") > 0, 0.5).otherwise(0.0)
    return base.join(quoted, same, "left").select(
        "doc_id", "text_hash", F.col("n").cast("long").alias("n_words"), F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("named")), ",").alias("base_labels"),
        F.array_join(F.sort_array(everything), ",").alias("labels"),
        F.greatest(phrase_score, F.coalesce("cover", F.lit(0.0))).alias("score"),
    )
