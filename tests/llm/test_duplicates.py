"""Exact and near duplicates against brute force.  All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgeflow.llm import near_duplicates
from lodgeflow.llm.components import connected_components
from lodgeflow.llm.exact_duplicates import BLOCK_BYTES, drop_duplicates, duplicate_groups
from lodgeflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id long, text string, kept string, row string, text_hash int"


def _docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def copies():
    long = "é" * BLOCK_BYTES  # two bytes each, so blocks cut between and within many characters
    return [
        (1, "a b"), (2, "a b"), (3, "a b "), (4, None), (5, ""), (6, long), (7, long), (8, long + "x"),
        (9, long[:-1] + "x"), (10, "same"), (10, "same"), (None, "same"), (None, "alone"), (11, long * 3), (12, long * 3),
        (13, long * 2 + "x" + long), (14, long + "x"),
    ]


def test_exact_groups_match_brute_force(spark, copies):
    found = duplicate_groups(_docs(spark, copies)).collect()
    groups = {}
    for doc_id, text in copies:
        groups.setdefault(text or "", []).append(doc_id)
    expected = []
    for doc_id, text in copies:
        ids = groups[text or ""]
        best = max((i for i in ids if i is not None), default=None)
        expected.append((doc_id, best, len(ids), hashlib.sha256((text or "").encode()).hexdigest()))
    key = str
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=key) == sorted(expected, key=key)
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_one_row_of_each_text_stays_with_its_columns(spark, copies):
    docs = _docs(spark, copies)
    left = drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.text or "" for r in left.collect()) == sorted({t or "" for _, t in copies})


def test_texts_stay_in_their_tasks_when_some_thousand_duplicates_go(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "64k")
    try:
        left = drop_duplicates(_docs(spark, [(k, f"text {k // 2}") for k in range(4000)]))
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in left.collect()) == list(range(1, 4000, 2))
    finally:
        spark.conf.set(name, before)


def test_duplicates_of_an_empty_table(spark):
    docs = _docs(spark, [])
    assert duplicate_groups(docs).count() == 0
    assert drop_duplicates(docs).count() == 0
    assert near_duplicate_groups(docs).count() == 0
    assert drop_near_duplicates(docs).count() == 0


def test_components_of_a_chain_a_loop_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (0, 1)]
    edges += [(200, k) for k in range(201, 230)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100, 102: 100} | {k: 200 for k in range(200, 230)}


def _edited(rng, words, share):
    return [rng.choice("uvwxyz") * 3 if rng.random() < share else word for word in words]


@pytest.fixture(scope="module")
def similar():
    """Groups of edited copies, texts that share a passage, and odd rows."""
    rng = random.Random(4)
    words = [f"w{k}" for k in range(400)]
    passage = rng.choices(words, k=60)
    rows = []
    for group in range(12):
        base = rng.choices(words, k=rng.choice([8, 40, 200, 1500]))
        rows += [(len(rows) + k, " ".join(_edited(rng, base, 0.015 * (k % 4)))) for k in range(12)]
    rows += [(1000 + k, " ".join(passage + rng.choices(words, k=40))) for k in range(40)]
    rows += [(2000, "One two\tthree"), (2001, "ONE TWO THREE"), (2002, "one two"), (2003, None), (2004, ""), (2005, " \n")]
    rows += [(2006, "É a b c d"), (2007, "é a b c d"), (None, "one two"), (5, rows[5][1]), (5, "other text here")]
    return rows


def _sets(rows):
    found = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        found.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    return found


def _expected(rows, percent):
    sets = _sets(rows)
    part = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                old, new = part[a], part[b]
                part = [new if p == old else p for p in part]
    ids = {}
    for (doc_id, _), p in zip(rows, part, strict=True):
        ids.setdefault(p, []).append(doc_id)
    least = {p: min((i for i in group if i is not None), default=None) for p, group in ids.items()}
    return sorted(((i, len(s), least[p]) for (i, _), s, p in zip(rows, sets, part, strict=True)), key=str)


def test_near_groups_match_brute_force(spark, similar):
    found = near_duplicate_groups(_docs(spark, similar), percent=85).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == _expected(similar, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_document_of_each_near_group_stays(spark, similar):
    docs = _docs(spark, similar)
    left = drop_near_duplicates(docs, percent=85)
    assert left.columns == docs.columns
    with_words = [row for row in similar if (row[1] or "").split()]
    groups = {(n, c) for _, n, c in _expected(with_words, 85)}
    components = {c for _, c in groups}
    # Two texts share doc_id 5, so one of them names a group that its number does not.
    assert left.where(F.trim("text") != "").count() == len(components) + 1
    assert left.where("text is null or text = '' or text = ' \n'").count() == 3


def test_estimate_follows_similarity():
    rng = random.Random(1)
    words = [str(rng.random()) for _ in range(3000)]
    a = near_duplicates.shingles(" ".join(words))
    b = near_duplicates.shingles(" ".join(words[:2800] + [str(rng.random()) for _ in range(200)]))
    exact = len(set(a) & set(b)) / len(set(a) | set(b))
    equal = (near_duplicates._minima(a) == near_duplicates._minima(b)).mean()
    assert abs(equal - exact) < 0.08


def _signature(shingles):
    """What is kept of a set: eight low bits of each minimum, and the band keys that they form."""
    low = near_duplicates._minima(shingles).astype(np.uint8)
    return low, near_duplicates._mix(low.view(np.uint64) + near_duplicates._BANDS)


@pytest.mark.parametrize("large, small", [(7, 6), (40, 34)])
def test_hardly_any_pair_at_the_threshold_is_lost(large, small):
    rng = np.random.default_rng(large)
    least, lost = near_duplicates.least_estimate(85), 0
    for _ in range(20_000):
        shingles = np.sort(rng.integers(0, 2**64 - 1, large, dtype=np.uint64))
        (a, a_bands), (b, b_bands) = _signature(shingles), _signature(np.delete(shingles, range(large - small)))
        estimate = 1 - np.mean((a ^ b) % 2**near_duplicates.BITS != 0) / (1 - 0.5**near_duplicates.BITS)
        lost += estimate < least or not (a_bands == b_bands).any()
    assert lost <= 5


def test_different_short_texts_are_no_candidates():
    texts = [f"a{k} b{k % 7} c{k}" for k in range(4000)]
    bands = np.concatenate([_signature(near_duplicates.shingles(text))[1] for text in texts])
    assert len(np.unique(bands)) > len(bands) - 10
