"""Packing documents into training sequences by multiway differencing.

Documents are tokenised and end with a separator id.  Whole sequences are cut
off long documents first.  The remainders are cut into smaller pieces and shared out over windows by
Karmarkar-Karp differencing: the two partial partitions with the largest
imbalances are merged, heavy windows of one with light windows of the other,
until one partition with nearly equal windows is left.  If a window is too full, their
number rises.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 1024
SEPARATOR = 0
#: Remainders that are shared out together; bounds a task's memory.
GROUP = 512
#: Remainders are cut into pieces of at most this part of a sequence.
CUT = 5
TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary's byte pairs were learned: pairs never cross these pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


@cache
def load_encoder(folder: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, those of the tokenizer in ``folder``.

    The ranks of the same vocabulary give these ids several times faster.  They know
    no special tokens, and white space of about a million characters is too long for
    the search for pieces, so texts with either go through the tokenizer itself.
    """
    tokenizer = Tokenizer.from_file(os.path.join(folder, TOKENIZER))
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    by_ranks = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if not any(token in text for token in special):
            try:
                return by_ranks.encode_to_numpy(text)
            except ValueError:  # white space that is too long
                pass
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    return encode


def nearly_equal_windows(sizes: list[int], count: int) -> list[list[int]]:
    """Positions of ``sizes`` shared out over ``count`` windows by Karmarkar-Karp differencing."""
    # A partial partition lists its windows that hold something, heaviest first, as (sum, number, items).
    heap = [(-size, k, [(size, k, k)]) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        heavy, light = heapq.heappop(heap)[2], heapq.heappop(heap)[2][::-1]
        both = max(0, len(heavy) + len(light) - count)
        split = len(heavy) - both
        merged = heavy[:split] + light[both:]
        for a, b in zip(heavy[split:], light[:both], strict=True):
            merged.append((a[0] + b[0], made, (a[2], b[2])))
            made += 1
        merged.sort(reverse=True)
        spread = merged[0][0] - (merged[-1][0] if len(merged) == count else 0)
        heapq.heappush(heap, (-spread, made, merged))
        made += 1
    windows = []
    for _, _, items in heap[0][2] if heap else []:
        found, rest = [], [items]
        while rest:
            item = rest.pop()
            if isinstance(item, tuple):
                rest.extend(item)
            else:
                found.append(item)
        windows.append(found)
    return windows


def fitted_windows(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of pieces (position in ``sizes``, start, length) that hold at most ``capacity``.

    Remainders are cut into equal pieces of at most a ``CUT``-th of the capacity, which
    differencing can balance closely.  The windows are as many as the total needs, and
    one more as long as any of them exceeds the capacity.
    """
    pieces = []
    for k, size in enumerate(sizes):
        parts = -(-size * CUT // capacity)
        edges = [size * part // parts for part in range(parts + 1)] if parts else []
        pieces += [(k, start, stop - start) for start, stop in zip(edges, edges[1:], strict=False)]
    lengths = [length for *_, length in pieces]
    count = -(-sum(lengths) // capacity)
    while True:
        windows = nearly_equal_windows(lengths, count)
        if all(sum(lengths[k] for k in window) <= capacity for window in windows):
            return [_joined(sorted(pieces[k] for k in window)) for window in windows]
        count += 1


def _joined(pieces: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Sorted pieces, with those that follow each other in one remainder as one."""
    found = pieces[:1]
    for item, start, length in pieces[1:]:
        last = found[-1]
        if last[0] == item and last[1] + last[2] == start:
            found[-1] = (item, last[1], last[2] + length)
        else:
            found.append((item, start, length))
    return found


def _packed(batches: Iterator[pa.RecordBatch], folder: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encode = load_encoder(folder)
    sequence = TaskContext.get().partitionId() << 40
    separator = np.array([SEPARATOR], "<u4").tobytes()
    rest: list[tuple] = []
    rows: list[tuple] = []

    def place(windows: list[list[tuple]]) -> None:
        nonlocal sequence
        for window in windows:
            offset = 0
            for (doc_id, ids, first), start, length in window:
                begin = first + start
                rows.append(
                    (doc_id, begin, ids[4 * begin : 4 * (begin + length)], len(ids) // 4, sequence, offset)
                )
                offset += length
            sequence += 1

    def share_out() -> None:
        windows = fitted_windows([len(ids) // 4 - first for _, ids, first in rest], capacity)
        place([[(rest[k], start, length) for k, start, length in window] for window in windows])
        rest.clear()

    types = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def batch_of_rows() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(types)
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for batch in batches:
        for doc_id, text in zip(*batch.columns, strict=True):
            ids = encode(text.as_py() or "").astype("<u4").tobytes() + separator
            whole = len(ids) // 4 // capacity * capacity
            place([[((doc_id.as_py(), ids, 0), start, capacity)] for start in range(0, whole, capacity)])
            if whole < len(ids) // 4:
                rest.append((doc_id.as_py(), ids, whole))
            if len(rest) == GROUP:
                share_out()
                yield batch_of_rows()
    share_out()
    yield batch_of_rows()


def pack_sequences(
    docs: DataFrame, tokenizer_folder: str | None = None, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pieces of tokenised documents, laid out in sequences of at most ``capacity`` tokens.

    ``docs`` has doc_id (long) and text; null text counts as empty.  Each row of
    the result is a piece: doc_id, start (the document's ids before it), ids
    (little-endian unsigned 32-bit), doc_tokens (the document's ids with its
    separator), sequence_id and offset (its place in the sequence).  Every id lies
    in exactly one piece; an empty text still has its separator, and repeated rows are
    packed as often as they occur.  Sequences hold documents of one input partition and
    are nearly full, but for the last ``GROUP`` documents of a partition.  ``tokenizer_folder`` holds the vocabulary on every
    executor and defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(partial(_packed, folder=folder, capacity=capacity), PIECES)
