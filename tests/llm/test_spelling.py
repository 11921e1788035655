"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest
from pyspark.sql import functions as F

from bizreport.llm.spelling import count_words, letter_runs, one_letter_apart, spelling_variants

LETTERS = "abcdefqrsté÷"


def changes_of(word):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + c + b[k:] for a, b in cuts for c in ("", *LETTERS) for k in (0, 1) if a + c + b[k:] != word and (c or b)}


def plain_variants(counts):
    """Counts by word, as rows (word, n, near words, form, its count, root)."""
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in changes_of(word) if w in counts]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 2 * n:
            forms[word] = best
    rows = []
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.append((word, n, len(near[word]), forms.get(word), counts.get(forms.get(word)), root))
    return sorted(rows)


def test_one_letter_apart():
    rng = random.Random(2)
    for _ in range(3000):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randrange(1, 6))) for _ in range(2))
        assert one_letter_apart(a, b) == (b in changes_of(a)), (a, b)


@pytest.mark.parametrize("place_words", [5000, 20])
def test_variants_are_those_of_all_pairs(spark, place_words):
    rng = random.Random(place_words)
    counts = {}
    for _ in range(40):
        word = "".join(rng.choice(LETTERS) for _ in range(rng.randrange(5, 12)))
        for _ in range(15):
            counts[word] = int(rng.paretovariate(0.5)) % 5000 + 3
            word = rng.choice(sorted(w for w in changes_of(word) if len(w) > 4))
    counts["a" * 300], counts["a" * 301] = 3, 6
    words = spark.createDataFrame(list(counts.items()), "word string, n long").withColumns({"root": F.lit(1), "near": F.lit("own")})
    got = spelling_variants(words, place_words=place_words)
    assert got.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == plain_variants(counts)


def test_words_are_counted_over_all_texts(spark):
    assert letter_runs("Él Niño's ÀB-cİd 12x×".encode()) == ["Él", "niño", "s", "Àb", "c", "d", "x×"]
    rows = [("Words words WORDS four",), (None,), ("",), ("other " * 70_000 + "other",), ("words other2words",), ("rare1 twice twice",)]
    docs = spark.createDataFrame(rows, "text string").withColumns({"n": F.lit("own"), "word": F.lit("own")}).repartition(3)
    assert {tuple(r) for r in count_words(docs).collect()} == {("words", 5), ("other", 70_002)}
    assert spelling_variants(count_words(docs.limit(0))).count() == 0
