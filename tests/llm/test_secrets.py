import numpy as np
import pytest

from lodgeflow.llm.secrets import (
    KINDS, LEAST_MEAN_RATIO, LEAST_RATIO, _transitions, find_secrets, learn_ratios, ordinary_identifiers, random_keys,
)

PROSE = "The house on the hill was sold in 2019 for 250000 euros, as the notary wrote to lena@example.com. "


@pytest.fixture(scope="module")
def ratios(spark):
    return learn_ratios(spark.createDataFrame([(PROSE,)] * 20 + [(None,), ("",)], "text string"))


def spans(spark, ratios, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(find_secrets(docs, ratios).collect())
    return [[(s.kind, texts[row.doc_id][s.start : s.end]) for s in row.spans] for row in rows]


def test_patterns_keep_their_places(spark, ratios):
    # All keys and passwords here are made up for the test.
    key = "0123456789abcdef" * 2
    found = spans(
        spark, ratios, f'é🙂 ToKeN = "{key}" end', "password: secret: abcdefghij", "AKIAABCDEFGHIJKL AKIASHORT", None or "",
        "api_key='abcd1234' api-key=abcd1234 PASSWD:12345678", "ſecret=abcdefgh",
    )
    assert found == [
        # The pattern takes "secret" as the value of "password" and goes on behind it.
        [("assign", f'ToKeN = "{key}'), ("hex", key)], [], [("access", "AKIAABCDEFGHIJKL")], [],
        [("assign", "api_key='abcd1234"), ("assign", "PASSWD:12345678")], [],
    ]


def test_random_strings_are_told_from_ordinary_ones(ratios):
    def share(strings):
        scores = [float((ratios.ravel() * _transitions(text)).sum()) for text in strings]
        return np.mean([s >= max(LEAST_RATIO, LEAST_MEAN_RATIO * len(t)) for s, t in zip(scores, strings, strict=True)])

    # Held-out strings, made with other seeds than the ones learned from.
    assert share([key for key in random_keys(99) if len(key) >= 24]) > 0.9
    assert share([name for name in ordinary_identifiers(98) if len(name) >= 16]) < 0.002


def test_unnamed_keys_are_found_in_text(spark, ratios):
    # A made-up key without a telling name.
    key = "zX9kQ2vLr8TnB4wYp6Hc3JdM5sGf7Ae"
    found = spans(spark, ratios, f"use {key} here", "MyVeryLongIdentifierName and a/path/to/some/file", PROSE * 300 + key)
    assert found == [[("random", key)], [], [("random", key)]]
    assert set(kind for row in found for kind, _ in row) <= set(KINDS)


def test_rows_and_tables_without_text(spark, ratios):
    docs = spark.createDataFrame([(1, None, 0), (1, None, 0), (None, "", 0)], "doc_id long, text string, spans int")
    assert [row.spans for row in find_secrets(docs, ratios).collect()] == [[], [], []]
    assert find_secrets(docs.limit(0), learn_ratios(docs.limit(0))).count() == 0
