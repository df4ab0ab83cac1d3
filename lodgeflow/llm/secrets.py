"""Secret scans with character Markov models.

Passwords, keys and tokens that stand beside a telling name or have a known shape are
found by patterns.  Others are recognised by their letters: one model holds how
characters follow each other in random strings, another how they do so in ordinary
words, numbers and identifiers, and a string counts as secret if the first one
explains it far better.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets, in the order in which those of one place are listed.
KINDS = ("assign", "access", "hex", "random")
#: A name of a secret, then its value.
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
#: Parts of these names; a text without them holds no assignment.
NAMES = ("passw", "secret", "token", "api")
LEAST_VALUE = 8
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Strings that the models judge; every long hexadecimal number lies in one.
STRING = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")

SYMBOLS = string.ascii_letters + string.digits + "+/_-="
#: Number of each byte's symbol; 0 is any other character and so the begin or end of a string.
_CODES = np.zeros(256, np.int64)
_CODES[list(SYMBOLS.encode())] = np.arange(1, len(SYMBOLS) + 1)
SIZE = len(SYMBOLS) + 1
#: Alphabets of the made-up keys, and how many keys of 16 to 64 characters each gives.
ALPHABETS = (
    "0123456789abcdef", string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_",
)
KEYS = 500
#: Words of the made-up identifiers, how they are joined, and how many identifiers there are.
IDENTIFIER_WORDS = (
    "access account add address all application array base batch build cache call check class client close code column "
    "config content context count create current data date default delete details error event example export field file "
    "filter final format from function get group handler header home html http id image import index info input is item "
    "json key label language last length level library line link list load local log main manager map max message method "
    "min model module name new node number object of offer open option order output page parameter parse path person point "
    "print process product public query read record report request response result room row save search select server "
    "service session set size sort source start state status stop string style system table target test text time title "
    "to type update url user value version view web width with word write year zone"
).split()
JOINTS = ("", "_", "-", "/")
IDENTIFIERS = 3000
#: Logarithm of the likelihood ratio from which a string is a secret: it outweighs odds of 1 to 100,000.
LEAST_RATIO = float(np.log(1e5))
#: The same for each character, so that a long name with a few odd places doesn't count.
LEAST_MEAN_RATIO = 0.5

SPANS = "doc_id long, spans array<struct<kind string, start long, end long, score double>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])


def _codes(text: str) -> np.ndarray:
    """Symbols of ``text`` between two marks for begin and end."""
    return _CODES[np.frombuffer(f" {text} ".encode("latin-1", "replace"), np.uint8)]


def _transitions(text: str) -> np.ndarray:
    codes = _codes(text)
    return np.bincount(codes[:-1] * SIZE + codes[1:], minlength=SIZE * SIZE)


def known_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the value) of the secrets that patterns find; kind counts from 0."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_VALUE]
    spans += [(m.start(), 1, m.end(), m.start()) for m in ACCESS_KEY.finditer(text)]
    for part in STRING.finditer(text):
        if part.end() - part.start() >= 32:
            spans += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text, part.start(), part.end())]
    return sorted(spans)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ordinary, secret = np.zeros((2, SIZE * SIZE), np.int64)
    for batch in batches:
        for value in batch.column(0):
            text = value.as_py() or ""
            rest, at = [], 0
            for start, _, end, value_start in known_spans(text):
                secret += _transitions(text[value_start:end])
                rest.append(text[at:start])
                at = max(at, end)
            ordinary += _transitions(" ".join([*rest, text[at:]]))
    cells = np.flatnonzero(ordinary + secret)
    yield pa.RecordBatch.from_arrays(
        [pa.array(cells), pa.array(ordinary[cells]), pa.array(secret[cells])], ["cell", "ordinary", "secret"]
    )


def random_keys(seed: int = 13) -> list[str]:
    """Made-up random keys over common alphabets: labelled examples for texts that hold few secrets."""
    rng = np.random.default_rng(seed)
    return [
        "".join(rng.choice(list(alphabet), rng.integers(16, 65))) for alphabet in ALPHABETS for _ in range(KEYS)
    ]


def ordinary_identifiers(seed: int = 14) -> list[str]:
    """Made-up names as in programs, addresses and paths, such as ``readTableRow2`` or ``2024-03-01-17``."""
    rng = np.random.default_rng(seed)
    found = []
    for k in range(IDENTIFIERS):
        if k % 10 == 0:
            found.append("-".join(map(str, rng.integers(0, 3000, rng.integers(3, 8)))))
            continue
        words = rng.choice(IDENTIFIER_WORDS, rng.integers(2, 7)).tolist()
        joint = str(rng.choice(JOINTS))
        if not joint:
            words[1:] = [word.capitalize() for word in words[1:]]
        elif rng.random() < 0.2:
            words = [word.upper() for word in words]
        end = str(rng.integers(0, 3000)) if rng.random() < 0.3 else ""
        found.append(joint.join([*words, end]) if end and rng.random() < 0.5 else joint.join(words) + end)
    return found


def learn_ratios(
    docs: DataFrame, keys: list[str] | None = None, identifiers: list[str] | None = None
) -> np.ndarray:
    """Logarithm of how much likelier each pair of characters is in a secret than in ordinary text.

    All texts of ``docs`` are counted.  What the patterns find is labelled secret, the rest
    ordinary.  ``keys`` are further secrets and ``identifiers`` further ordinary strings
    (``random_keys`` and ``ordinary_identifiers`` by default).  Counts are combined in the
    tasks, so only a table of character pairs reaches the driver.
    """
    cells = docs.select("text").mapInArrow(_count, "cell long, ordinary long, secret long")
    sums = cells.groupBy("cell").agg(F.sum("ordinary").alias("ordinary"), F.sum("secret").alias("secret")).collect()
    ordinary, secret = np.zeros((2, SIZE * SIZE))
    for row in sums:
        ordinary[row.cell], secret[row.cell] = row.ordinary, row.secret
    keys = sum(map(_transitions, random_keys() if keys is None else keys))
    identifiers = sum(map(_transitions, ordinary_identifiers() if identifiers is None else identifiers))
    # Prose would outweigh identifiers by its mass, and the secrets of a text may all be of one kind.
    ordinary *= min(1.0, identifiers.sum() / max(ordinary.sum(), 1))
    secret *= min(1.0, keys.sum() / max(secret.sum(), 1))
    ordinary, secret = (ordinary + identifiers).reshape(SIZE, SIZE), (secret + keys).reshape(SIZE, SIZE)

    def chances(counts: np.ndarray) -> np.ndarray:
        inside = counts[:, 1:] + 0.5
        return np.log(inside / inside.sum(axis=1, keepdims=True))

    return np.pad(chances(secret) - chances(ordinary), ((0, 0), (1, 0)))


def _scan(batches: Iterator[pa.RecordBatch], ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    def ratio(value: str) -> float:
        codes = _codes(value)
        return float(ratios[codes[:-1], codes[1:]].sum())

    for batch in batches:
        rows = []
        for value in batch.column(1):
            text = value.as_py() or ""
            known = known_spans(text)
            spans = [(start, kind, end, ratio(text[value_start:end])) for start, kind, end, value_start in known]
            for found in STRING.finditer(text):
                start, end = found.span()
                if any(start < other[2] and other[0] < end for other in known):
                    continue
                score = ratio(found[0])
                if score >= max(LEAST_RATIO, LEAST_MEAN_RATIO * (end - start)):
                    spans.append((start, 3, end, score))
            rows.append([
                {"kind": KINDS[kind], "start": start, "end": end, "score": score}
                for start, kind, end, score in sorted(spans)
            ])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(_SPAN))], ["doc_id", "spans"])


def find_secrets(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Secrets in each text: doc_id and spans (kind, start, end, score), by start and kind.

    ``docs`` has doc_id and text; other columns are ignored.  One row is returned for each
    input row, repeated ones too; null text counts as empty and holds no secret.  ``start``
    and ``end`` count characters from 0, ``end`` is behind the span.  Kinds are ``assign`` (a telling
    name with its value), ``access`` (an access key id), ``hex`` (a long hexadecimal number) and
    ``random`` (a string that the models of ``learn_ratios`` recognise, apart from the others).
    ``score`` is the logarithm of the likelihood ratio of the value.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(partial(_scan, ratios=ratios), SPANS)
