"""Scoring text quality by regularised quadratic discriminant analysis.

Each class of labelled documents is a normal distribution over transformed
statistics of the text.  Its covariance is shrunk towards that of all classes
and towards a diagonal, which keeps it invertible for few rows.  The score
compares the two log densities, computed from cached Cholesky factors.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import store

#: Shares of the pooled covariance and of its diagonal in each class's covariance.
POOLED, DIAGONAL = 0.1, 0.05
#: Score from which a document is predicted to be good.
GOOD = 0.7
#: Log density differences are divided by this before they become a score, since the statistics are not exactly normal.
TEMPERATURE = 2.0

N_FEATURES = 12
SCORES = "doc_id long, score double"


class Class(NamedTuple):
    log_prior: float
    mean: np.ndarray
    inverse_factor: np.ndarray
    log_volume: float


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a text: ratios as log odds or square roots, counts as logarithms."""
    text = text or ""
    words = text.split()
    n, chars = max(1, len(words)), max(1, len(text))
    upper = sum(map(str.isupper, words))
    plain = sum(map(str.isalpha, words))
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:], words[2:], strict=False)))
    lines = text.split("\n")
    ended = text.count(". ") + text.count(".\n") + text.endswith(".")
    symbols = len(re.findall(r"[#*$%&|<>!_=+~^\\{}\[\]@]", text))
    return [
        np.log1p(len(words)),
        np.log(sum(map(len, words)) / n + 0.5),
        np.sqrt(symbols / n),
        np.sqrt(upper / n),
        np.sqrt(1 - plain / n),
        np.log(len(counts) / n + 0.01),
        np.sqrt(max(counts.values(), default=0) / n),
        np.log(pairs / max(1, n - 2) + 0.01),
        np.log1p(len(lines)),
        np.sqrt(1 - len(set(lines)) / len(lines)),
        np.sqrt(ended / n),
        np.sqrt(sum(map(text.count, "0123456789")) / chars),
    ]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [statistics(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "statistics"]
        )


def measure_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) for each row of ``docs`` (doc_id, text); null text counts as empty.

    The rows are stored, so each text is read once, and joins with labels and the
    scoring move a dozen numbers and no text.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return store(rows.mapInArrow(_measured, "doc_id long, statistics array<double>"), "text-statistics")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(-1, N_FEATURES)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, sums and sums of products of the statistics by label, one row for each batch and label."""
    for batch in batches:
        label = np.array(batch.column(1).to_pylist(), int)
        rows = _matrix(batch.column(0))
        found = [(int(k), rows[label == k]) for k in np.unique(label)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([k for k, _ in found], pa.int64()),
                pa.array([len(x) for _, x in found], pa.int64()),
                pa.array([x.sum(0) for _, x in found], pa.list_(pa.float64())),
                pa.array([(x.T @ x).ravel() for _, x in found], pa.list_(pa.float64())),
            ],
            ["label", "n", "sums", "products"],
        )


def learn_classes(labelled: DataFrame) -> list[Class]:
    """The two classes, 0 and 1, from rows of (statistics, quality); other labels are left out.

    Only counts, sums and products reach the driver.  A class without rows is as
    the other one, so that every score is 0.5.
    """
    schema = "label long, n long, sums array<double>, products array<double>"
    rows = labelled.where("quality in (0, 1)").select("statistics", F.col("quality").cast("int"))
    places = rows.mapInArrow(_moments, schema).select(
        "label", "n", F.posexplode(F.concat("sums", "products")).alias("place", "value")
    )
    sums = places.groupBy("label", "place").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    found: dict[int, tuple[int, np.ndarray]] = {}
    for label, group in _by_label(sums.orderBy("label", "place").collect()):
        found[label] = (group[0].n, np.array([row.value for row in group]))
    if len(found) < 2:
        nothing = Class(0.0, np.zeros(N_FEATURES), np.eye(N_FEATURES), 0.0)
        return [nothing, nothing]
    total = sum(n for n, _ in found.values())
    means, covariances = {}, {}
    for label, (n, values) in found.items():
        means[label] = values[:N_FEATURES] / n
        covariances[label] = values[N_FEATURES:].reshape(N_FEATURES, -1) / n - np.outer(means[label], means[label])
    pooled = sum(covariances[k] * found[k][0] for k in found) / total
    diagonal = np.diag(np.diag(pooled) + 1e-4)
    classes = []
    for label in (0, 1):
        shrunk = (1 - POOLED - DIAGONAL) * covariances[label] + POOLED * pooled + DIAGONAL * diagonal
        factor = np.linalg.cholesky(shrunk)
        classes.append(
            Class(
                float(np.log(found[label][0] / total)), means[label], np.linalg.inv(factor),
                2 * float(np.log(np.diag(factor)).sum()),
            )
        )
    return classes


def _by_label(rows: list) -> list[tuple[int, list]]:
    return [(label, [row for row in rows if row.label == label]) for label in sorted({row.label for row in rows})]


def _log_density(x: np.ndarray, kind: Class) -> np.ndarray:
    distance = (((x - kind.mean) @ kind.inverse_factor.T) ** 2).sum(1)
    return kind.log_prior - 0.5 * (distance + kind.log_volume)


def _scores(batches: Iterator[pa.RecordBatch], classes: list[Class]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = _matrix(batch.column(1))
        lead = (_log_density(x, classes[1]) - _log_density(x, classes[0])) / TEMPERATURE
        score = 1 / (1 + np.exp(-np.clip(lead, -500, 500)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])


def score_quality(measured: DataFrame, classes: list[Class]) -> DataFrame:
    """(doc_id, score, predicted) for each row of ``measured``, a result of ``measure_texts``.

    The score is between 0 and 1 and higher where the good class is likelier.
    predicted is 1 from a score of ``GOOD``.
    """
    scores = measured.select("doc_id", "statistics").mapInArrow(partial(_scores, classes=classes), SCORES)
    return scores.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
