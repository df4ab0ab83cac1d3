"""Spelling variants of words, found through an index of grams of variable length.

Each word is decomposed into grams, one from each place.  A gram is as short as
possible, but one that begins at more than ``LIST_WORDS`` places of the vocabulary is
extended by a letter, so common letter sequences don't make long lists.  Whether a
gram ends depends on its own letters alone.  An edit therefore affects just the grams
that cover it, and the most that cover one letter bound what a word can lose: two
words that differ by one edit share all other grams.  So each word needs to look only
into its shortest lists, one more than it can lose, and candidates are verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.common import store
from lodgeflow.llm.licenses import LOWER, UPPER

#: Letters of the shortest and the longest grams, with a mark at either end of a word.
SHORTEST, LONGEST = 3, 5
START, END = "\x02", "\x03"
#: Shorter words could lose all their grams in one edit.
LEAST_LETTERS = SHORTEST + LONGEST - 2
#: Places of a gram beyond which it is extended.
LIST_WORDS = 50
#: A variant is this many times as rare as the form that it is a variant of.
RARER = 5


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = 5) -> DataFrame:
    """(word, n) of the words in ``docs.text``, with A-Z as a-z, that occur at least ``least_count`` times.

    Words are the longest runs of letters A-Z, a-z and the characters from À to ÿ.
    """
    lower = F.translate("text", UPPER, LOWER)
    words = F.regexp_extract_all(lower, F.lit(f"[a-zÀ-ÿ]{{{least_letters},}}"), 0)
    found = docs.select(F.explode(words).alias("word"))
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _grams(words: DataFrame) -> DataFrame:
    """(word, place, gram): the decomposition of each word."""
    places = F.sequence(F.lit(1), F.length("word") + 3 - SHORTEST)
    marked = F.concat(F.lit(START), "word", F.lit(END))
    rows = words.select("word", F.explode(places).alias("place"), marked.alias("marked"))
    rows = rows.select("word", "place", F.substring("marked", F.col("place"), F.lit(LONGEST)).alias("longest"))

    lengths = range(SHORTEST, LONGEST)
    prefixes = rows.select(F.explode(F.array(*[F.substring("longest", 1, k) for k in lengths])).alias("prefix"))
    common = store(prefixes.groupBy("prefix").agg(F.count("*").alias("n")).where(F.col("n") > LIST_WORDS).drop("n"), "grams")
    # A prefix is at least as common as the longer ones, so common ones count the added letters.
    added = F.lit(0)
    for k in lengths:
        known = common.select(F.col("prefix").alias(f"prefix{k}"))
        rows = rows.join(known, F.substring("longest", 1, k) == F.col(f"prefix{k}"), "left")
        added = added + F.col(f"prefix{k}").isNotNull().cast("int")
    return rows.select("word", "place", F.substring("longest", F.lit(1), SHORTEST + added).alias("gram"))


def _most_covering(lengths: Column) -> Column:
    """The most grams that cover one letter, from the gram lengths by place."""

    def covering(i: Column) -> Column:
        reach = [F.coalesce((F.get(lengths, i - k) > k).cast("int"), F.lit(0)) for k in range(LONGEST)]
        return sum(reach[1:], reach[0])

    return F.array_max(F.transform(F.sequence(F.lit(0), F.size(lengths) - 1), covering))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for all words that one edit turns into another, in both directions.

    ``words`` has distinct words of at least ``LEAST_LETTERS`` letters with their count
    n.  An edit inserts, deletes or replaces one code point.
    """
    # The second "ana" of "banana" is another gram than the first.
    same = Window.partitionBy("word", "gram").orderBy("place")
    grams = store(_grams(words).withColumn("copy", F.row_number().over(same)), "word-grams")
    lists = grams.groupBy("gram", "copy").agg(F.count("*").alias("size"))
    gathered = grams.join(lists, ["gram", "copy"]).groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("place", F.length("gram").alias("letters")))).alias("places"),
        F.sort_array(F.collect_list(F.struct("size", "gram", "copy"))).alias("lists"),
    )
    lost = gathered.select("word", "lists", _most_covering(F.col("places.letters")).alias("lost"))
    probes = lost.select("word", F.explode(F.slice("lists", F.lit(1), F.col("lost") + 1)).alias("list"))
    rows = store(
        probes.join(words, "word").select("word", "n", "list.gram", "list.copy", F.length("word").alias("letters")),
        "word-lists",
    )
    longer = rows.withColumn("other_letters", F.explode(F.array("letters", F.col("letters") - 1)))
    x, y = longer.alias("x"), rows.alias("y")
    shared = F.expr("x.gram = y.gram and x.copy = y.copy and x.other_letters = y.letters")
    once = F.expr("x.letters > y.letters or x.word < y.word")
    pairs = x.join(y, shared & once & (F.levenshtein("x.word", "y.word", 1) == 1)).select(
        "x.word", "x.n", F.col("y.word").alias("other"), F.col("y.n").alias("other_n")
    )
    pairs = store(pairs.distinct(), "near-words")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def group_spellings(words: DataFrame) -> DataFrame:
    """The common form of each word that looks like a variant of one.

    ``words`` has distinct words of at least ``LEAST_LETTERS`` letters with their count
    n (``word_counts``).  One row is returned for each: word, form (of the words one
    edit away the most frequent one, the first in code-point order of equals, if it is
    ``RARER`` times as frequent; else null), root (where following forms ends; the word
    itself without one), n, n_near (words one edit away) and form_n.  A null word is
    near nothing and stays.
    """
    words = store(words.select("word", F.col("n").cast("long").alias("n")), "words")
    best = near_words(words.where("word is not null")).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best")
    )
    chosen = -F.col("best.less") >= RARER * F.col("n")
    forms = store(
        words.join(best, "word", "left").select(
            "word", F.when(chosen, F.col("best.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(chosen, -F.col("best.less")).alias("form_n"),
        ), "forms",
    )
    roots = _ends(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _ends(steps: DataFrame) -> DataFrame:
    """(word, root) where each chain of ``steps`` (word, root) ends.

    Every pass doubles the steps taken.  Counts grow along a chain, so it has an end and is short.
    """
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = store(steps.join(further, "root", "left").select("word", "root", "next"), "roots")
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return steps
