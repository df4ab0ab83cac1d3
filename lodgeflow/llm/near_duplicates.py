"""Near duplicates by b-bit MinHash.

A document is the set of its distinct runs of five words.  Each set keeps the
low bits of 256 minima: eight bits each for finding candidates, where eight
minima form one 64-bit band key, and four bits each for an estimate, packed into
sixteen longs.  Two sets that share a band key are candidates; the number of
minima with equal bits, corrected for the sixteenth that agree by chance,
estimates their similarity; those that may reach the threshold are compared on
their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import store, without_rows
from lodgeflow.llm.components import connected_components

SHINGLE_WORDS = 5
MINIMA = 256
#: Minima in a band key.  With 32 bands a pair of similarity 0.85 is missed once in 26,000
#: times, and one of 0.8 once in 350.
ROWS = 8
#: Standard deviations of the bit estimate that a candidate may fall below the threshold.
MARGIN = 4
#: All members of a band are first compared with so many of its central ones.
CENTRES = 8
#: Low bits of each minimum in the estimate, and the longs that hold them.
BITS = 4
WORDS = [f"b{k}" for k in range(MINIMA * BITS // 64)]
#: Shingles hashed by all functions in one step; bounds memory for long documents.
CHUNK = 1024

_rng = np.random.default_rng(20)
_FACTORS = (_rng.integers(0, 2**32, MINIMA, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)[:, None]
_SHIFTS = _rng.integers(0, 2**32, MINIMA, dtype=np.uint64).astype(np.uint32)[:, None]
_NUMBERS = np.arange(MINIMA, dtype=np.uint64) << np.uint64(32)
_PLACES = _rng.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BANDS = _rng.integers(0, 2**63, MINIMA // ROWS, dtype=np.uint64)

SKETCH = (
    "doc_id long, text_hash long, n_shingles long, node long, bands array<long>, "
    + ", ".join(f"{word} long" for word in WORDS)
)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of five words; A-Z count as a-z.

    A text with fewer words is one run; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)
    n = max(1, len(hashes) - SHINGLE_WORDS + 1)
    total = np.full(n, len(words) if len(words) < SHINGLE_WORDS else SHINGLE_WORDS, np.uint64)
    for k, place in enumerate(_PLACES[: len(words)]):
        total = _mix(total + hashes[k : k + n] * place)
    return np.unique(total)


def _minima(found: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the set, mixed with the function's number.

    The functions multiply and add, so without mixing the low bits of all minima
    would depend on the low bits of the same few shingles.
    """
    least = np.full(MINIMA, 2**32 - 1, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), CHUNK):
        values = _FACTORS * short[None, start : start + CHUNK] + _SHIFTS
        np.minimum(least, values.min(axis=1), out=least)
    return _mix(least + _NUMBERS)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [*[pa.int64()] * 4, pa.list_(pa.int64()), *[pa.int64()] * len(WORDS)]
    names = ["doc_id", "text_hash", "n_shingles", "node", "bands", *WORDS]
    for batch in batches:
        rows: list[list] = []
        for doc_id, text, text_hash in zip(*batch.columns, strict=True):
            key = [doc_id.as_py(), text_hash.as_py()]
            found = shingles(text.as_py())
            if not len(found):
                rows.append([*key, 0, None, [], *[0] * len(WORDS)])
                continue
            least = _minima(found)
            bands = _mix(np.ascontiguousarray(least.astype(np.uint8)).view(np.uint64) + _BANDS)
            bits = np.packbits(least.astype(np.uint8)[:, None] >> np.arange(BITS, dtype=np.uint8) & 1).view(np.uint64)
            rows.append([*key, len(found), _node(found), _signed(bands).tolist(), *_signed(bits).tolist()])
        columns = zip(*rows, strict=True) if rows else [[] for _ in types]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names
        )


def _node(found: np.ndarray) -> int:
    """One signed 64-bit name for a whole set."""
    return int.from_bytes(xxhash.xxh3_64_digest(found.tobytes()), "big", signed=True)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingles(text.as_py()) for text in batch.column(0)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(map(_node, found), pa.int64()), pa.array(map(_signed, found), pa.list_(pa.int64()))],
            ["node", "shingles"],
        )


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity by equal low bits of the minima in two rows.

    Differing bits are found by exclusive or; those of a minimum are folded into its
    lowest one and counted.  Unrelated minima agree by chance once in 2 ** ``BITS`` cases.
    """
    lowest = F.lit(sum(1 << k for k in range(0, 64, BITS)))
    unequal = F.lit(0)
    for word in WORDS:
        differing = F.col(f"{a}.{word}").bitwiseXOR(F.col(f"{b}.{word}"))
        either = differing
        for k in range(1, BITS):
            either = either.bitwiseOR(F.shiftrightunsigned(differing, k))
        unequal = unequal + F.bit_count(either.bitwiseAND(lowest))
    return 1 - unequal / MINIMA / (1 - 0.5**BITS)


def least_estimate(percent: int) -> float:
    """The estimate that a pair of similarity ``percent`` falls below only by an error of ``MARGIN`` deviations."""
    share, chance = percent / 100, 0.5**BITS
    equal = share + (1 - share) * chance
    return share - MARGIN * float(np.sqrt(equal * (1 - equal) / MINIMA)) / (1 - chance)


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a similarity of at least ``percent`` per cent.

    ``docs`` has doc_id (long) and text; other columns are ignored.  One row is
    returned for each input row: doc_id, n_shingles, component_id (the smallest
    doc_id that links reach, its own included), kept (doc_id equals component_id),
    group_key (one value for each group) and text_hash.  Texts without a word are linked with nothing; a null doc_id
    never names a group that has another.  Rows repeated as a whole are both
    marked kept.

    Documents with equal sets are one node from the start, so groups of exact
    copies of any size cost no comparisons.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    sketches = store(hashed.mapInArrow(_sketches, SKETCH), "sketches")
    nodes = sketches.where("n_shingles > 0")
    unique = nodes.dropDuplicates(["node"])
    # A set so small that one more shingle makes it too different can only be linked with equal ones.
    large = unique.where(F.col("n_shingles") * 100 >= percent * (F.col("n_shingles") + 1))
    rows = large.select("node", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = store(rows.join(shared, "band"), "bands")
    edges = _linked_pairs(docs, unique, members, percent)

    sizes = nodes.groupBy("node").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies"))
    parts = sizes.join(connected_components(edges), "node", "left")
    names = parts.groupBy("component").agg(F.min("least_id").alias("group_id"))
    groups = parts.where("copies > 1 or component is not null").join(names.dropna(subset="component"), "component", "left")
    # A plain table, so that a join with many copies of a text can be split.
    groups = store(groups.select("node", "component", F.coalesce("group_id", "least_id").alias("group_id")), "groups")
    component_id = F.coalesce("group_id", "doc_id")
    return sketches.join(groups, "node", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
        F.coalesce("component", "node").alias("group_key"),
        "text_hash",
    )


def _linked_pairs(docs: DataFrame, unique: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Edges between candidates whose full sets are similar enough.

    First each band only compares its members with a few central ones, those that
    share the most bands with others, and each set is confirmed against the
    likeliest of them.  That connects nearly all of a large group of edited copies,
    so no pairs inside it are left.  Then each member outside the largest connected
    part of its band is compared with all that it is not yet connected to; the
    estimate is part of that join, so only likely pairs come out of it, each from
    the first band that it shares.  Every candidate pair is so compared or already
    connected.
    """
    ids = unique.join(members.select("node").distinct(), "node", "left_semi")
    bits = store(ids.select("node", "doc_id", "bands", *WORDS), "bits")
    # The ids grow with the documents, so they are joined and not sent to every task.
    wanted = bits.select(F.col("doc_id").alias("wanted")).distinct().hint("merge")
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi").select("text")
    sets = texts.mapInArrow(_sets, "node long, shingles array<long>").dropDuplicates(["node"])
    sets = store(sets, "sets")

    busy = members.groupBy("node").agg(F.sum("n").alias("weight"))
    members = members.join(bits.drop("doc_id"), "node").join(busy, "node").drop("n")
    estimate = estimated_similarity("x", "y")
    near = (F.col("x.band") == F.col("y.band")) & (estimate >= least_estimate(percent))

    group = F.pmod(F.xxhash64("node"), F.lit(CENTRES)).alias("group")
    centres = members.groupBy("band", group).agg(F.max(F.struct("weight", "node", *WORDS)).alias("y"))
    pairs = members.alias("x").join(
        centres.select("band", "y.*").alias("y"), near & (F.col("x.node") != F.col("y.node"))
    )
    # Of several that are surely similar, the most central one counts.
    rank = F.struct(F.least(estimate, F.lit(percent / 100)), "y.weight", "y.node")
    best = pairs.groupBy("x.node").agg(F.max(rank).alias("best")).select("node", F.col("best.node").alias("other"))
    edges = store(_confirmed(best, sets, percent), "links")

    labels = connected_components(edges).withColumnRenamed("component", "part")
    rows = _open_members(members.join(labels, "node", "left").withColumn("part", F.coalesce("part", "node")))
    apart = F.expr("x.part <> y.part and (y.part = y.main or x.part < y.part)")
    first = F.col("x.band") == F.get(F.array_intersect("x.bands", "y.bands"), F.lit(0))
    likely = rows.where("part <> main").alias("x").join(rows.alias("y"), near & apart & first)
    likely = store(likely.select(F.col("x.node").alias("node"), F.col("y.node").alias("other")).distinct(), "likely")
    return edges.union(_confirmed(likely, sets, percent))


def _open_members(rows: DataFrame) -> DataFrame:
    """The rows of bands that hold several parts, with the largest part of each band as ``main``."""
    sizes = rows.groupBy("band", "part").agg(F.count("*").alias("k"))
    bands = sizes.groupBy("band").agg(F.max(F.struct("k", "part")).alias("most"), F.count("*").alias("parts"))
    bands = bands.where("parts > 1").select("band", F.col("most.part").alias("main"))
    return store(rows.join(bands, "band"), "open-bands")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (node, other) that reach the threshold on their full sets, as edges (a, b)."""
    both = F.size(F.array_intersect("x.shingles", "y.shingles"))
    sizes = F.size("x.shingles") + F.size("y.shingles")
    return (
        pairs.alias("p").join(sets.alias("x"), F.col("p.node") == F.col("x.node"))
        .join(sets.alias("y"), F.col("p.other") == F.col("y.node"))
        .select(F.col("p.node").alias("a"), F.col("p.other").alias("b"), both.alias("common"), sizes.alias("sizes"))
        .where(F.col("common") * 100 >= percent * (F.col("sizes") - F.col("common")))
        .select("a", "b")
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, with all its columns.

    Documents without a word all stay.  A null doc_id ranks last.  Rows repeated
    with one doc_id and text stay or go together.
    """
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    groups = near_duplicate_groups(docs, percent).where("group_key is not null").withColumn("rank", rank)
    first = groups.groupBy("group_key").agg(F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1")
    return without_rows(docs, groups.join(first, "group_key").where("rank <> first"))
