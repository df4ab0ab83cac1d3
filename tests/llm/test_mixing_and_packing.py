"""Source mixing and packing.  All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgeflow.llm.mixing import MOST_REPEATS, mix_sources, mixed_documents, source_targets
from lodgeflow.llm.packing import fitted_windows, nearly_equal_windows, pack_sequences


def _even_targets(sizes, weights):
    """Share all words by weight and hand on what is above the limit, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    target, left, open_names = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and open_names:
        total = sum(weight[n] for n in open_names)
        share = {n: left * weight[n] / total for n in open_names}
        left = 0.0
        for name, more in share.items():
            target[name] += more
            if target[name] >= 3 * sizes[name]:
                left += target[name] - 3 * sizes[name]
                target[name] = 3.0 * sizes[name]
                open_names.discard(name)
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 1000, "é": 50, None: 300, "Z": 0}, {"a": 5}, {"a": 0}, {"a": 1, "b": 1, "c": 10_000},
])
def test_targets_match_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(rows, (5.0, 2.0, 1.0)).collect()}
    assert found == pytest.approx(_even_targets(sizes, (5, 2, 1)), abs=1e-6)


@pytest.fixture(scope="module")
def mixture():
    rng = random.Random(2)
    rows = []
    for source, count in (("big", 900), ("small", 60), ("rare", 5), (None, 80)):
        rows += [(len(rows) + k, "word " * int(rng.lognormvariate(4, 1)), source) for k in range(count)]
    rows += [(9000, None, "small"), (9001, "", "big"), (None, "a b c", "big"), (3, rows[3][1], "big"), (9002, None, "empty")]
    return rows


def _mix_docs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.withColumns({"name": F.lit(1), "copies": F.lit(2), "size": F.lit("x")})


def test_sources_reach_their_targets(spark, mixture):
    docs = _mix_docs(spark, mixture)
    found = mix_sources(docs).toPandas()
    assert len(found) == len(mixture)
    assert (found["taken"] <= MOST_REPEATS * found["size"]).all()
    by_source = found.groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert by_source["taken"].to_numpy() == pytest.approx(by_source["target"].to_numpy(), rel=0.02, abs=3)
    again = mix_sources(docs.repartition(7)).toPandas()
    key = ["doc_id", "taken", "size"]
    assert found[key].sort_values(key).to_numpy().tolist()[:-1] == again[key].sort_values(key).to_numpy().tolist()[:-1]


@pytest.mark.parametrize("weight", [0.7, 1.3])
def test_one_very_long_document_leaves_no_gap(spark, weight):
    rng = random.Random(4)
    rows = [(k, "word " * rng.randint(20, 180), "ab"[k % 2]) for k in range(800)] + [(800, "word " * 40_000, "a")]
    found = mix_sources(_mix_docs(spark, rows), (weight, 1.0)).toPandas()
    by_source = found.groupby("source").agg({"taken": "sum", "target": "first"})
    assert by_source["taken"].to_numpy() == pytest.approx(by_source["target"].to_numpy(), rel=0.003)


def test_documents_are_repeated_as_planned(spark, mixture):
    docs = _mix_docs(spark, mixture)
    taken = mix_sources(docs).agg(F.sum("taken")).first()[0]
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.agg(F.sum(F.size(F.split(F.trim("text"), " ")) * (F.trim("text") != "").cast("int"))).first()[0]
    assert words == pytest.approx(taken, rel=0.01)


def test_mix_of_an_empty_table(spark):
    assert mix_sources(_mix_docs(spark, [])).count() == 0


def test_windows_are_nearly_equal():
    rng = random.Random(3)
    sizes = [rng.randint(1, 200) for _ in range(300)]
    windows = nearly_equal_windows(sizes, 20)
    assert sorted(k for window in windows for k in window) == list(range(300))
    sums = [sum(sizes[k] for k in window) for window in windows]
    assert max(sums) - min(sums) <= 3


@pytest.mark.parametrize("sizes", [[], [1], [1023] * 7, [600] * 9, [1] * 2000, list(range(1, 900, 7))])
def test_windows_never_exceed_their_capacity(sizes):
    windows = fitted_windows(sizes, 1024)
    assert all(0 < sum(length for *_, length in window) <= 1024 for window in windows)
    assert len(windows) <= -(-sum(sizes) // 1024) + 1
    places = [(k, place) for window in windows for k, start, length in window for place in range(start, start + length)]
    assert sorted(places) == [(k, place) for k, size in enumerate(sizes) for place in range(size)]


def test_ids_come_back_whole(spark):
    rng = random.Random(6)
    texts = [
        None, "", " ", "a  b\n\n c\t d ", "it's <|endoftext|> 12,5", "日本語 é x  y", "x" * 30_000, "a" + " " * 1_200_000 + "b",
        *(" ".join(str(rng.random())[2:] for _ in range(rng.randint(1, 400))) for _ in range(300)),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(1)).repartition(3)
    pieces = pack_sequences(docs).toPandas().sort_values(["doc_id", "start"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert set(own["doc_tokens"]) == {len(ids)}
        assert own["start"].tolist() == [0, *(own["ids"].str.len() // 4).cumsum().tolist()[:-1]]
    assert pieces["doc_id"].nunique() == len(texts)
    pieces = pieces.assign(length=pieces["ids"].str.len() // 4).sort_values(["sequence_id", "offset"])
    sums = pieces.groupby("sequence_id")["length"]
    assert (sums.cumsum() - pieces["length"] == pieces["offset"]).all()
    assert sums.sum().max() <= 1024
    assert sums.sum().mean() > 0.97 * 1024
