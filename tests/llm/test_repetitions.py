import random

from lodgeflow.llm.jobs import repeated_passages
from lodgeflow.llm.repetitions import collapse_repetitions, find_runs


def plain_runs(words, least_words, least_copies):
    """Every run by trying all periods at all places."""
    found = []
    for q in range(1, len(words) // least_copies + 1):
        start = 0
        while start + q < len(words):
            stop = start
            while stop + q < len(words) and words[stop] == words[stop + q]:
                stop += 1
            length = stop - start + q
            stretch = words[start : start + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, q))
            if length >= max(least_words, least_copies * q) and stop > start and not smaller:
                found.append((start, length, q))
            start = stop + 1
    return sorted(found)


def made_up_words(rng):
    """Words of a small alphabet, so that runs of all kinds occur; some texts end in a repeated passage."""
    n, letters = rng.randint(0, 60), rng.choice([1, 2, 2, 3, 5])
    words = [b"abcde"[k : k + 1] for k in (rng.randrange(letters) for _ in range(n))]
    if n and rng.random() < 0.5:
        start = rng.randrange(n)
        period = rng.randint(1, max(1, (n - start) // 3))
        words = [words[k] if k < start else words[start + (k - start) % period] for k in range(n)]
    return words


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(5)
    for _ in range(2000):
        words = made_up_words(rng)
        for least_words, copies in ((6, 4), (2, 2), (9, 3)):
            assert find_runs(words, least_words, copies) == plain_runs(words, least_words, copies), words


def test_documents_keep_the_first_period_of_each_run(spark):
    rows = [
        (1, "so la la la la la la end", 10), (2, None, 11), (3, "", 12), (4, " \n\t ", 13), (None, "x y " * 5000, 14),
        (1, "so la la la la la la end", 10), (5, "a b c d", 15), (6, "é é é\u00a0é é é é é", 16),
    ]
    # Columns named like those of the result must not matter.
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted(collapse_repetitions(docs).collect(), key=lambda row: (row.doc_id or 0, row.n_words))
    assert [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.text) for r in found] == [
        (None, 10000, [(0, 10000, 2)], "x y"),
        (1, 8, [(1, 6, 1)], "so la end"), (1, 8, [(1, 6, 1)], "so la end"),
        (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""), (5, 4, [], "a b c d"),
        # A no-break space is part of a word.
        (6, 7, [], "é é é\u00a0é é é é é"),
    ]


def test_longest_run_is_reported(spark):
    text = " ".join(["a"] * 8 + ["-"] + ["b"] * 8 + ["-"] + ["c", "d"] * 3)
    docs = spark.createDataFrame([(1, text), (2, "plain")], "doc_id long, text string")
    first, second = sorted(repeated_passages(docs).collect())
    assert first[:6] == (1, 2, 0, 8, 1, 8000)
    assert second[:6] == (2, 0, None, None, None, None)
    assert repeated_passages(docs.limit(0)).count() == 0
