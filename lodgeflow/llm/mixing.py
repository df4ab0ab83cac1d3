"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the number of times the mix should hold it.  Among
all rates that give every source its target of words, entropy balancing picks
those closest to 1 in relative entropy.  They have the form of an exponential
tilt, here with an upper bound on the rate, and one multiplier for each source,
which Newton steps on the convex dual find from sums over the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.common import rows_with_keys, same_row, store

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source and no document is taken more often than this.
MOST_REPEATS = 3
#: Newton steps end when every source is this close to its target, relatively.
TOLERANCE = 1e-7
MOST_STEPS = 60
#: Rates are rounded to this part of a copy, so that sums over them are exact and reruns agree.
UNIT = 1_000_000
#: Documents that hold more than this share of their source's target get whole copies first.
LONG = 0.002
#: Documents of one source and size are ranked in this many groups.
BUCKETS = 64


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``sizes`` (source, source_size, one row for each source) with each source's ``target``.

    Sources in order of code points, null last, take ``weights`` in turn and share
    all words.  A target stops at ``MOST_REPEATS`` times its source's words; what
    is cut off goes to the other sources by weight.  The table has one row for
    each source, so ordering it in one task is cheap.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    place = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), place.cast("int") + 1)
    cap = F.col("source_size") * float(MOST_REPEATS)
    # In order of cap / weight the full sources come first: a source is full if an even
    # level over it and all later ones, with what earlier ones leave, exceeds its cap.
    before = Window.orderBy("fill", "source").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("fill", "source").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    levels = (
        sizes.withColumn("weight", weight).withColumn("cap", cap).withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("even", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything))
    )
    return levels.select(
        *sizes.columns,
        F.least(F.col("cap"), F.coalesce(F.col("even") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def _rate(multiplier: Column, scaled: Column) -> Column:
    """The rate that is closest to 1 in relative entropy between 0 and ``MOST_REPEATS``."""
    return MOST_REPEATS / (1 + (MOST_REPEATS - 1) * F.exp(-multiplier * scaled))


def balance(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, mean, multiplier) such that the rates of each source add up to its target.

    ``cells`` counts the documents (n) by source and size.  Each step sums the
    words taken and their slope over all cells.  The sum grows with the
    multiplier, so every step narrows its bounds; one that leaves them is replaced
    by their middle.  Sources whose target is all they can give, or nothing, get no
    multiplier.
    """
    between = (F.col("target") > 0) & (F.col("target") < F.col("source_size") * MOST_REPEATS)
    state = store(
        targets.where("source_size > 0").select(
            "source", "target", (~between).alias("done"),
            (F.col("source_size") / F.col("documents")).alias("mean"),
            F.when(between, 0.0).alias("multiplier"),
            F.lit(-1e300).alias("low"), F.lit(1e300).alias("high"),
        ), "mix-state",
    )
    for _ in range(MOST_STEPS):
        open_sources = state.where("not done")
        if open_sources.isEmpty():
            break
        joined = cells.join(open_sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        scaled = F.col("size") / F.col("mean")
        rate = _rate(F.col("multiplier"), scaled)
        words = F.col("n") * F.col("size")
        sums = joined.groupBy("name").agg(
            F.sum(words * rate).alias("taken"),
            F.sum(words * scaled * rate * (1 - rate / MOST_REPEATS)).alias("slope"),
        )
        old = F.col("multiplier")
        reach = 1 + F.abs(old)
        step = F.coalesce(F.try_divide("gap", "slope"), F.signum("gap") * reach)
        stepped = (
            state.join(sums, F.col("source").eqNullSafe(F.col("name")), "left")
            .withColumn("gap", F.col("target") - F.col("taken"))
            .withColumn("low", F.when(F.col("gap") > 0, old).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("gap") < 0, old).otherwise(F.col("high")))
            .withColumn("done", F.col("done") | (F.abs("gap") <= TOLERANCE * F.col("target")))
            .withColumn("next", old + F.greatest(-reach, F.least(reach, step)))
        )
        inside = (F.col("next") > F.col("low")) & (F.col("next") < F.col("high"))
        moved = F.when(F.col("done"), old).when(inside, F.col("next")).otherwise((F.col("low") + F.col("high")) / 2)
        state = store(
            stepped.select("source", "target", "done", "mean", moved.alias("multiplier"), "low", "high"), "mix-state"
        )
    return state.select("source", "mean", F.round("multiplier", 6).alias("multiplier"))


def _planned_rate() -> Column:
    """The rate of a size in a source of which ``target`` words are wanted."""
    tilted = _rate(F.col("multiplier"), F.col("size") / F.col("mean"))
    return F.coalesce(tilted, F.when(F.col("target") > 0, float(MOST_REPEATS)).otherwise(0.0))


def _copies_of_long(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """(name, wanted, rest_size, rest_documents, long) for each source with words.

    ``long`` lists the sizes of its long documents, longest first, with the copies
    that all documents of a size get together.  What rounding them adds or leaves
    out is spread over all shorter documents: ``wanted`` words remain for those that
    are not long.  A source has at most 1 / ``LONG`` long documents for each time that
    its words exceed its target.
    """
    planned = targets.withColumnRenamed("source", "name").join(
        balance(cells, targets), F.col("name").eqNullSafe(F.col("source"))
    ).drop("source")
    is_long = F.col("size") > LONG * F.col("target")
    entry = F.struct("size", "n", _planned_rate().alias("rate"))
    sources = cells.join(planned, F.col("source").eqNullSafe(F.col("name"))).groupBy("name").agg(
        F.first("target").alias("target"), F.first("source_size").alias("words"),
        F.coalesce(F.sum(F.when(~is_long, F.col("n") * F.col("size"))), F.lit(0)).alias("rest_size"),
        F.coalesce(F.sum(F.when(~is_long, F.col("n"))), F.lit(0)).alias("rest_documents"),
        F.sort_array(F.collect_list(F.when(is_long, entry)), asc=False).alias("sizes"),
    )

    def add(state: Column, cell: Column) -> Column:
        wanted, planned, words, size, n = state["wanted"], state["planned"], state["words"], cell["size"], cell["n"]
        shorter = words - n * size
        # Rates move towards 0 or the limit, all by the same part of their way.
        less = cell["rate"] * F.coalesce(F.try_divide(wanted, planned), F.lit(0.0))
        room = F.coalesce(F.try_divide(MOST_REPEATS * words - wanted, MOST_REPEATS * words - planned), F.lit(0.0))
        rate = F.when(wanted <= planned, less).otherwise(MOST_REPEATS - (MOST_REPEATS - cell["rate"]) * room)
        # Shorter documents must be able to give what is then missing; if none can, the nearest count is taken.
        most = F.floor(wanted / size)
        least = F.ceil((wanted - MOST_REPEATS * shorter) / size)
        over, under = (most + 1) * size - wanted, wanted - most * size - MOST_REPEATS * shorter
        count = F.when(least <= most, F.greatest(least, F.least(most, F.round(rate * n).cast("long")))).otherwise(
            most + F.when(over < under, 1).otherwise(0)
        )
        count = F.greatest(F.lit(0), F.least(MOST_REPEATS * n, count)).cast("long")
        return F.struct(
            (wanted - count * size).alias("wanted"), (planned - cell["rate"] * n * size).alias("planned"),
            shorter.alias("words"),
            F.concat(state["long"], F.array(F.struct(size.alias("size"), count.alias("count")))).alias("long"),
        )

    start = F.struct(
        F.col("target").alias("wanted"), F.col("target").alias("planned"), F.col("words").alias("words"),
        F.array().cast("array<struct<size:bigint,count:bigint>>").alias("long"),
    )
    return sources.withColumn("state", F.aggregate("sizes", start, add)).select(
        "name", F.col("state.wanted").alias("wanted"), "rest_size", "rest_documents", F.col("state.long").alias("long")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """How often a mix by source weights holds each document.

    ``docs`` has doc_id, text and source.  One row is returned for each input row:
    doc_id, text_hash, size (words), source, source_size, target (words that the
    source should give), copies and taken (copies * size).  Texts without words
    have rate 1 and take nothing.  Null is a source of its own.

    Long documents get whole copies first, and the rates of the others are solved
    again for the words still missing.  These rates become whole copies by systematic
    sampling in order of size: the copies of each source follow the running sum of
    its rates, so the words they hold differ from the target by no more than about
    one document that is not long.  Documents of one source and size are ranked in
    groups by hash, never all in one task.
    """
    key = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(BUCKETS)).alias("bucket")
    sized = store(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", count_words(F.col("text")).alias("size"))
        .select("*", key), "sizes",
    )
    grid = store(sized.groupBy("source", "size", "bucket").agg(F.count("*").alias("n")), "size-counts")
    cells = store(grid.groupBy("source", "size").agg(F.sum("n").alias("n")), "size-cells")
    sizes = cells.groupBy("source").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("documents")
    )
    targets = store(source_targets(sizes, weights), "mix-targets")

    long = store(_copies_of_long(cells, targets), "mix-long")
    counts = long.select(F.col("name").alias("of"), F.explode("long").alias("long")).select("of", "long.*")
    counts = store(counts.withColumnRenamed("size", "long_size"), "mix-long-sizes")
    is_long = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("long_size"))
    rest = long.select(
        F.col("name").alias("source"), F.col("wanted").alias("target"), F.col("rest_size").alias("source_size"),
        F.col("rest_documents").alias("documents"),
    )
    rates = balance(cells.join(counts, is_long, "left_anti"), rest).withColumnRenamed("source", "key")
    planned = store(
        rest.select(F.col("source").alias("name"), "target")
        .join(rates, F.col("name").eqNullSafe(F.col("key")), "left").drop("key"), "mix-plan",
    )
    rate = F.when(F.col("size") == 0, F.lit(1.0)).otherwise(F.coalesce(F.col("count") / F.col("n"), _planned_rate()))
    earlier = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    part = F.col("rate") % UNIT
    # Copies of long documents are whole for each size, so their sums start anew.
    by_size = (
        cells.join(planned, F.col("source").eqNullSafe(F.col("name")), "left").join(counts, is_long, "left")
        .withColumn("rate", F.round(rate * UNIT).cast("long"))
        .withColumn("before", F.coalesce(F.sum(F.col("n") * part).over(earlier), F.lit(0)))
        .select(F.col("source").alias("name"), F.col("size").alias("cell_size"), "rate",
                F.when(F.col("count").isNull(), F.col("before")).otherwise(0).alias("before"))
    )
    by_size = by_size.join(
        targets.select(F.col("source").alias("key"), "source_size", "target"), F.col("name").eqNullSafe(F.col("key"))
    ).drop("key")
    within = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ahead = grid.withColumn("ahead", F.coalesce(F.sum("n").over(within), F.lit(0)))
    shares = ahead.join(
        store(by_size, "mix-rates"), F.col("source").eqNullSafe(F.col("name")) & (F.col("size") == F.col("cell_size"))
    ).select("name", "cell_size", F.col("bucket").alias("cell_bucket"), "source_size", "target", "rate",
             (F.col("before") + F.col("ahead") * part).alias("before"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy("doc_id", "text_hash"))
    up_to = F.col("before") + part * F.col("rank") + UNIT // 2
    extra = F.floor(up_to / UNIT) - F.floor((up_to - part) / UNIT)
    copies = (F.floor(F.col("rate") / UNIT) + extra).cast("long")
    here = (
        F.col("source").eqNullSafe(F.col("name"))
        & (F.col("size") == F.col("cell_size")) & (F.col("bucket") == F.col("cell_bucket"))
    )
    return sized.withColumn("rank", rank).join(store(shares, "mix-shares"), here).select(
        "doc_id", "text_hash", "size", "source", "source_size", "target", copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The documents as often as the mix holds them, with all their columns."""
    plan = mix_sources(docs, weights).groupBy("doc_id", "text_hash").agg(F.max("copies").alias("copies"))
    plan = store(plan.where("copies <> 1"), "mix-copies")
    times = F.coalesce(F.col("copies"), F.lit(1)).cast("int")
    rows = rows_with_keys(docs).join(plan, same_row(), "left").where(times > 0)
    return rows.select("doc", F.explode(F.array_repeat(F.lit(0), times)).alias("copy")).select("doc.*")
