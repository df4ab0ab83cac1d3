import random

import pytest

from lodgeflow.llm import spellings
from lodgeflow.llm.spellings import group_spellings, near_words, word_counts


def one_edit_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


def made_up_words(seed):
    """Random words, repeated letters included, with edited copies of them."""
    rng = random.Random(seed)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(150)}
    words |= {"a" * k for k in range(6, 12)} | {"ba" * k for k in range(3, 7)} | {"z" * 3000, "z" * 2999}
    for word in sorted(words):
        k = rng.randrange(len(word))
        words.add(word[:k] + rng.choice(["", "x", word[k] + "y"]) + word[k + 1 :])
    return sorted(word for word in words if len(word) >= 6)


@pytest.mark.parametrize("list_words", [0, 5, 50])
def test_near_words_equal_a_comparison_of_all(spark, monkeypatch, list_words):
    monkeypatch.setattr(spellings, "LIST_WORDS", list_words)
    words = made_up_words(list_words)
    table = spark.createDataFrame([(word, 5) for word in words], "word string, n long")
    found = near_words(table).select("word", "other").collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == {(a, b) for a in words for b in words if a != b and one_edit_apart(a, b)}


def test_variants_follow_their_forms_to_the_root(spark):
    rows = [("letters", 1000), ("lettersx", 200), ("letersx", 40), ("lettres", 7), ("betters", 1000), ("better", 150), ("lonely", 5), (None, 9)]
    table = spark.createDataFrame(rows, "word string, n long")
    found = {row.word: tuple(row)[1:] for row in group_spellings(table).collect()}
    assert found == {
        "letters": (None, "letters", 1000, 2, None),
        "betters": (None, "betters", 1000, 2, None),
        "lettersx": ("letters", "letters", 200, 2, 1000),
        "letersx": ("lettersx", "letters", 40, 1, 200),
        "better": ("betters", "betters", 150, 1, 1000),
        "lettres": (None, "lettres", 7, 0, None),
        "lonely": (None, "lonely", 5, 0, None),
        None: (None, None, 9, 0, None),
    }
    assert group_spellings(table.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Straße STRASSE strasse, strasse-strasse " + "x " * 30000 + "strasse", None, "", "Élan-vital Élanvital"] + ["élanvital"] * 5
    docs = spark.createDataFrame([(text, k) for k, text in enumerate(texts)], "text string, word int")
    assert {tuple(row) for row in word_counts(docs).collect()} == {("strasse", 5), ("élanvital", 5)}
