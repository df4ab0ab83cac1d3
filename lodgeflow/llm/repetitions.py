"""Passages that repeat a few words over and over.

A run is a stretch of words that repeats with some period and cannot be made
longer.  Runs are read off the suffixes of a text: pairs of neighbouring
suffixes, longest common beginning (LCP) first, unite classes of positions, as
Kruskal's algorithm unites trees.  Each class keeps its positions in order.  Where
a union makes two positions neighbours, the words between them repeat at least as
far as the LCP; if that reaches from the one position to the other, they seed a run.

All runs are found this way.  The first two copies of a run's period become
neighbours exactly at the LCP that ends the run: a position between them with the
same LCP would give the run a shorter period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and holds its period at least so many times.
LEAST_WORDS = 6
LEAST_COPIES = 4

RUNS = "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, text string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _ranks(words: list[bytes]) -> list[np.ndarray]:
    """Order of the stretches of 1, 2, 4, ... words from each place, until all of them differ.

    Equal stretches have equal ranks.  A stretch cut off by the end differs from all others.
    """
    numbers: dict[bytes, int] = {}
    n = len(words)
    ranks = [np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int32, n)]
    while ranks[-1].max() < n - 1:
        last, half = ranks[-1], 1 << (len(ranks) - 1)
        after = np.zeros(n, np.int64)
        after[: n - half] = last[half:] + np.int64(1)
        _, rank = np.unique(last * np.int64(n + 1) + after, return_inverse=True)
        ranks.append(rank.astype(np.int32))
    return ranks


def _neighbours(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and how many words each has in common with the next."""
    n = len(ranks[-1])
    order = np.empty(n, np.int64)
    order[ranks[-1]] = np.arange(n)
    common = np.zeros(n - 1, np.int64)
    for level in reversed(range(len(ranks))):
        a, b = order[:-1] + common, order[1:] + common
        inside = np.maximum(a, b) < n
        equal = inside & (ranks[level][np.where(inside, a, 0)] == ranks[level][np.where(inside, b, 0)])
        common += equal.astype(np.int64) << level
    return order, common


def _merge(large: list[int], small: list[int]) -> list[tuple[int, int]]:
    """Add the positions of ``small`` to ``large``; pairs (i, j), i < j, that become neighbours."""
    pairs = []
    for k, x in enumerate(small):
        at = bisect_left(large, x)
        if at and (k == 0 or small[k - 1] < large[at - 1]):
            pairs.append((large[at - 1], x))
        if at < len(large) and (k + 1 == len(small) or small[k + 1] > large[at]):
            pairs.append((x, large[at]))
    if 16 * len(small) < len(large):
        for x in small:
            insort(large, x)
    else:
        large += small
        large.sort()
    return pairs


def find_runs(
    words: list[bytes], least_words: int = LEAST_WORDS, least_copies: int = LEAST_COPIES
) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``, in that order.

    ``least_copies`` is 2 or more.  ``period`` is the smallest one of its stretch.
    """
    if len(words) < least_words:
        return []
    ranks = _ranks(words)
    order, common = _neighbours(ranks)
    least = min(max(least_words - q, (least_copies - 1) * q) for q in range(1, least_words + 1))
    edges = np.flatnonzero(common >= least)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    ids, found = ranks[0], []
    # Classes are stretches of the suffix order, known by either end.
    members: dict[int, list[int]] = {}
    first: dict[int, int] = {}
    last: dict[int, int] = {}
    for left, reach in zip(edges.tolist(), common[edges].tolist(), strict=True):
        right = left + 1
        start, stop = first.pop(left, left), last.pop(right, right)
        a = members.pop(start, None) or [int(order[left])]
        b = members.pop(right, None) or [int(order[right])]
        large, small = (a, b) if len(a) >= len(b) else (b, a)
        for i, j in _merge(large, small):
            period = j - i
            whole = i == 0 or ids[i - 1] != ids[j - 1]
            if whole and period + reach >= max(least_words, least_copies * period):
                found.append((i, period + reach, period))
        members[start] = large
        first[stop], last[start] = start, stop
    return sorted(found)


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with only the first period of each run."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[k] for k in np.flatnonzero(kept)]


def _scan(batches: Iterator[pa.RecordBatch], least_words: int, least_copies: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, runs, texts = [], [], []
        for text in batch.column(1):
            words = (text.as_py() or b"").split()
            found = find_runs(words, least_words, least_copies)
            counts.append(len(words))
            runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
            texts.append(b" ".join(without_repeats(words, found)))
        columns = [
            batch.column(0), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(_RUN)),
            pa.array(texts, pa.binary()).cast(pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "text"])


def collapse_repetitions(
    docs: DataFrame, least_words: int = LEAST_WORDS, least_copies: int = LEAST_COPIES
) -> DataFrame:
    """Runs of each document, and its words with only the first period of each run.

    ``docs`` has doc_id and text; other columns are ignored.  One row is returned
    for each input row, repeated ones too: doc_id, n_words, runs (by start, then
    period; start counts words from 0) and text, the words that are left joined by one
    space.  Null text counts as empty and gives no runs and an empty text.  A text is
    searched as a whole; that takes about 200 bytes a word.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(partial(_scan, least_words=least_words, least_copies=least_copies), RUNS)
