"""Spelling variants against a comparison of all pairs of words."""

import random

import numpy as np
import pytest

from tillcast.llm.fm_index import FmIndex, one_error
from tillcast.llm.spelling import count_words, near_words, spelling_variants

WORDS = "word string, n long, near int, form string"


def one_longer_or_replaced(word: str, other: str) -> bool:
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other)) == 1
    return len(other) == len(word) + 1 and any(other[:i] + other[i + 1:] == word for i in range(len(other)))


def near(word: str, other: str) -> bool:
    return one_longer_or_replaced(word, other) or one_longer_or_replaced(other, word)


def random_words(seed: int, letters: str, count: int, longest: int) -> list[str]:
    draw = random.Random(seed)
    return sorted({"".join(draw.choices(letters, k=draw.randint(1, longest))) for _ in range(count)})


@pytest.mark.parametrize("letters", ["a", "ab", "abé", "aß日𝄞"])
def test_index_finds_each_word_once(letters):
    for seed in range(20):
        words = random_words(seed, letters, 30, 6)
        queries = random_words(seed + 100, letters + "z", 10, 6) + words
        exact = np.array([(seed + i) % (len(query) + 1) for i, query in enumerate(queries)])
        found = one_error(FmIndex(words), queries, exact)
        assert sorted(zip(*(part.tolist() for part in found))) == [
            (i, j) for i, query in enumerate(queries) for j, word in enumerate(words)
            if one_longer_or_replaced(query, word) and word[:exact[i]] == query[:exact[i]]]


@pytest.mark.parametrize("block_words", [50_000, 7])
def test_near_words(spark, block_words):
    """Also where many words share a half and have to be dealt to several lists."""
    words = random_words(1, "ab", 150, 9) + ["long" * 500, "long" * 500 + "x"] + ["shared" + c for c in "abcdefghijklmnopq"]
    rows = spark.createDataFrame([(word, i) for i, word in enumerate(words)], "word string, n long")
    found = [tuple(r) for r in near_words(rows, block_words).collect()]
    assert sorted(found) == sorted((a, i, b, j) for i, a in enumerate(words) for j, b in enumerate(words) if near(a, b))


def test_forms_follow_to_the_root(spark):
    rows = [("colour", 1000, 0, "x"), ("color", 100, 0, "x"), ("colr", 10, None, None), ("cool", 9, 0, "x"),
            ("tiesa", 50, 0, "x"), ("tiesb", 50, 0, "x"), ("ties", 5, 0, "x"), ("alone", 3, 0, "x"),
            (None, 4, 0, "x"), ("", 4, 0, "x"), ("a" * 3000, 2, 0, "x")]
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, WORDS)).collect()}
    assert found == {
        "colour": (None, "colour", 1000, 1, None), "color": ("colour", "colour", 100, 2, 1000),
        "colr": ("color", "colour", 10, 1, 100), "cool": (None, "cool", 9, 0, None),
        "tiesa": (None, "tiesa", 50, 2, None), "tiesb": (None, "tiesb", 50, 2, None),
        "ties": ("tiesa", "tiesa", 5, 2, 50), "alone": (None, "alone", 3, 0, None),
        "a" * 3000: (None, "a" * 3000, 2, 0, None)}
    assert spelling_variants(spark.createDataFrame([], WORDS)).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(t, "x") for t in ["Straßen straßen, STRAßEN ÉTAGÈRE étagère", None, "", "short x" * 9,
                                                     "Étagère_étagère7étagère", "y" * 9000, "y" * 9000]], "text string, word string")
    assert {tuple(r) for r in count_words(docs).collect()} == {
        ("straßen", 3), ("étagère", 3), ("y" * 9000, 2)}
