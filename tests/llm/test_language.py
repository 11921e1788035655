"""Cross-parsing against a direct greedy search, and languages of made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from bizreport.llm.language import _parsing_table, count_phrases, detect_languages, keep_recognised, learn_languages, suffix_automaton


def greedy(sample, text):
    """Longest phrases found in the sample; a letter it lacks is a phrase of its own."""
    phrases = i = 0
    while i < len(text):
        n = 1
        while i + n < len(text) and text[i : i + n + 1] in sample:
            n += 1
        i, phrases = i + n, phrases + 1
    return phrases


def test_phrases_equal_a_greedy_search():
    rng = random.Random(1)
    for letters in (2, 4, 9):
        sample = bytes(rng.randrange(3, 3 + letters) for _ in range(300))
        texts = [bytes(rng.randrange(3, 4 + letters) for _ in range(n)) for n in (1, 2, 50, 400, 1500)]
        table = _parsing_table(suffix_automaton(list(sample)), 65)
        got = count_phrases([np.frombuffer(t, np.uint8) for t in texts], table)
        assert got.tolist() == [greedy(sample, t) for t in texts]


def made_up(spark):
    rng = random.Random(2)
    speech = {"aa": ["kalo", "mita", "sen", "ö"], "bb": ["the", "wor", "ding", "of"], "cc": ["жы", "бук", "вa"]}
    rows = [(i, " ".join(rng.choices(speech[lang], k=rng.choice([5, 60]))), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_and_odd_texts(spark):
    labelled = made_up(spark).union(spark.createDataFrame([(1, None, "aa"), (2, "words", None), (3, "123", "dd")], "doc_id long, text string, lang string"))
    model = learn_languages(labelled)
    assert [name for name, _, _ in model.languages] == ["aa", "bb", "cc"]
    docs = made_up(spark).withColumn("score", F.lit("clashing name"))
    assert detect_languages(docs, model).filter("lang != lang_pred OR score <= 0 OR score > 1").count() == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " 12 !? "), (4, "the " * 100_000), (5, "漢字")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in detect_languages(odd, model).collect()}
    assert [got[i] for i in (1, 2, 3, 4)] == ["und"] * 3 + ["bb"] and got[5] in ("aa", "bb", "cc")
    kept = keep_recognised(odd.withColumn("score", F.lit(5)), model)
    assert kept.columns == ["doc_id", "text", "score"] and sorted((r.doc_id, r.score) for r in kept.collect()) == [(4, 5), (5, 5)]


def test_languages_with_thousands_of_letters(spark):
    rng = random.Random(4)
    scripts = {"han": range(0x4E00, 0x5600), "hangul": range(0xAC00, 0xB400), "kana": range(0x3041, 0x3091), "latin": range(97, 123), "mixed": range(0x4E00, 0x5600)}
    words = {lang: ["".join(map(chr, rng.choices(letters, k=3))) for _ in range(700)] for lang, letters in scripts.items()}
    say = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    labelled = spark.createDataFrame([(lang, say(lang, 400)) for lang in words for _ in range(20)], "lang string, text string")
    docs = spark.createDataFrame([(lang, say(lang, 30)) for lang in words for _ in range(20)], "lang string, text string")
    found = detect_languages(docs, learn_languages(labelled))
    assert found.filter("lang != lang_pred OR score < 0.2").count() == 0


def test_few_long_texts_and_many_copies_are_learned(spark):
    long = [(f"l{i}", f"repeat('{a} ', 500000) || repeat('{b} ', 1500000)") for i, (a, b) in enumerate(["kalo mita".split(), "the wor".split(), "бук жы".split()])]
    texts = [spark.range(1).selectExpr(f"'{lang}' AS lang", f"{text} AS text") for lang, text in long]
    copies = spark.range(2000).selectExpr("'copied' AS lang", "repeat('zun ', 1000) AS text")
    short = spark.range(3).selectExpr("'short' AS lang", "'ebi' || id AS text")
    model = learn_languages(texts[0].union(texts[1]).union(texts[2]).union(copies).union(short))
    lengths = {name: 2**bits for name, _, bits in model.languages}
    assert sorted(lengths) == ["copied", "l0", "l1", "l2", "short"]
    assert all(lengths[lang] > 29_000 for lang, _ in long) and 3900 < lengths["copied"] < 4100 and lengths["short"] > 12
    docs = spark.createDataFrame([(w, lang) for lang, w in [("l0", "kalo"), ("l0", "mita"), ("l1", "the"), ("l1", "wor"), ("l2", "бук"), ("l2", "жы")]], "text string, lang string")
    assert detect_languages(docs.withColumn("text", F.expr("repeat(text || ' ', 50)")), model).filter("lang != lang_pred").count() == 0


def test_nothing_to_learn_or_to_detect(spark):
    docs = made_up(spark)
    empty = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in detect_languages(docs, empty).collect()} == {"und"}
    assert detect_languages(docs.limit(0), learn_languages(docs)).count() == 0
