"""Main text of web pages by a linear-chain conditional random field.

A page is a chain of leaf text blocks.  Features of each block and the label of
its neighbour decide together which blocks are main text; the best labelling of
the whole chain is found by the Viterbi algorithm.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.page_blocks import block_features, leaf_blocks
from lodgeflow.llm.page_samples import MAIN_MARK, labelled_pages

SAMPLE_PAGES, SEED = 700, 5
STEPS, RATE, PENALTY = 150, 0.2, 1e-5
#: Features seen on fewer labelled blocks are left out.
LEAST_SEEN = 5


class Model(NamedTuple):
    """Scores of main text (label 1) over other text (label 0)."""

    weights: dict[str, float]
    start: tuple[float, float]
    moves: tuple[tuple[float, float], tuple[float, float]]


def labelled_chain(page: str) -> tuple[list[list[str]], list[int]]:
    """Features and labels of the blocks of a page in which ``MAIN_MARK`` marks main text."""
    blocks = leaf_blocks(page)
    features = [block_features(block._replace(text=block.text.replace(MAIN_MARK, ""))) for block in blocks]
    return features, [int(MAIN_MARK in block.text) for block in blocks]


def train(chains: list[tuple[list[list[str]], list[int]]]) -> Model:
    """Weights of greatest penalised likelihood, by gradient steps over all pages at once.

    Pages are padded to one length; forward and backward sums give the expected
    labels and moves, and the gradient is what was seen less what was expected.
    """
    chains = [chain for chain in chains if chain[1]]
    seen = Counter(name for features, _ in chains for block in features for name in block)
    names = {name: k for k, name in enumerate(sorted(n for n, k in seen.items() if k >= LEAST_SEEN))}
    pages, longest = len(chains), max(len(labels) for _, labels in chains)
    x = np.zeros((pages, longest, len(names) + 1), np.float32)
    y, real = np.zeros((pages, longest), int), np.zeros((pages, longest), bool)
    for page, (features, labels) in enumerate(chains):
        real[page, : len(labels)], y[page, : len(labels)] = True, labels
        for place, block in enumerate(features):
            x[page, place, [names[name] for name in block if name in names]] = 1
            x[page, place, -1] = 1  # a feature of every block
    follows = real[:, 1:]
    seen_moves = np.zeros((2, 2))
    np.add.at(seen_moves, (y[:, :-1][follows], y[:, 1:][follows]), 1)
    seen_start = np.bincount(y[:, 0], minlength=2)

    values = np.zeros(len(names) + 1 + 4 + 2)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, moves, start = values[:-6], values[-6:-2].reshape(2, 2), values[-2:]
        emit = np.zeros((pages, longest, 2))
        emit[..., 1] = x @ weights.astype(np.float32)
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        forward[:, 0] = start + emit[:, 0]
        for t in range(1, longest):
            onward = np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1) + emit[:, t]
            forward[:, t] = np.where(real[:, t, None], onward, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            back = np.logaddexp.reduce(moves + (emit[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(real[:, t + 1, None], back, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        label = np.exp(forward + backward - total[:, None, None]) * real[..., None]
        pair = forward[:, :-1, :, None] + moves + (emit + backward)[:, 1:, None, :] - total[:, None, None, None]
        expected_moves = (np.exp(np.minimum(pair, 0)) * follows[..., None, None]).sum((0, 1))
        miss = (y * real - label[..., 1]).astype(np.float32)
        gradient = np.concatenate(
            [np.tensordot(miss, x, 2), (seen_moves - expected_moves).ravel(), seen_start - label[:, 0].sum(0)]
        ) / pages - PENALTY * values
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    moves = values[-6:-2].reshape(2, 2)
    found = {name: float(values[k]) for name, k in names.items()} | {"": float(values[len(names)])}
    return Model(found, tuple(values[-2:].tolist()), tuple(map(tuple, moves.tolist())))


def decode(features: list[list[str]], model: Model) -> list[int]:
    """The most likely labels of a chain of blocks."""
    (stay, enter), (leave, go_on) = model.moves
    always = model.weights.get("", 0.0)
    other, main, choices = 0.0, 0.0, []
    for place, block in enumerate(features):
        score = always + sum(model.weights.get(name, 0.0) for name in block)
        if place == 0:
            other, main = model.start[0], model.start[1] + score
            continue
        choices.append((int(main + leave > other + stay), int(main + go_on > other + enter)))
        other, main = max(other + stay, main + leave), max(other + enter, main + go_on) + score
    labels = [int(main > other)] if features else []
    for choice in reversed(choices):
        labels.append(choice[labels[-1]])
    return labels[::-1]


def main_text(page: str | None, model: Model) -> str:
    """The main blocks of a page in their order, an empty line between them."""
    blocks = leaf_blocks(page or "")
    labels = decode([block_features(block) for block in blocks], model)
    return "\n\n".join(block.text for block, label in zip(blocks, labels, strict=True) if label)


def learn_model() -> Model:
    """A model of the made-up labelled pages."""
    return train([labelled_chain(page) for page in labelled_pages(SAMPLE_PAGES, SEED)])


def _texts(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py(), model) for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages`` (page_id, url, html).

    text holds the article with its headings, an empty line between blocks: no menus,
    headers, footers, sidebars, notices, adverts, forms, scripts or comments of
    readers.  White space inside a block is one space.  Null html, or a page
    without main text, gives an empty text.  n_chars counts code points.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    texts = rows.mapInArrow(partial(_texts, model=model or learn_model()), "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
