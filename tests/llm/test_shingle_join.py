"""Similarity groups against a comparison of all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from bizreport.llm.shingle_join import document_groups, similar_documents, similar_groups, similar_sets
from tests.conftest import data_dir
from tests.llm.test_simhash import groups_of


def plain_shingles(text, words=5):
    w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[i : i + words]) for i in range(len(w) - words + 1)) or frozenset([tuple(w)] if w else [])


def similar(a, b, percent=80):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def plain_groups(rows):
    """Rows (key, text) with distinct keys as (key, number of shingles, smallest key of the group)."""
    sets = {k: plain_shingles(t) for k, t in rows}
    by_gram = {}
    for k, s in sets.items():
        for g in s:
            by_gram.setdefault(g, []).append(k)
    near = {(a, b) for keys in by_gram.values() if len(keys) > 1 for a in keys for b in keys if a < b and similar(sets[a], sets[b])}
    linked = sorted({k for pair in near for k in pair})
    groups = groups_of(linked, lambda a, b: (a, b) in near)
    return sorted((k, len(s), groups.get(k, k)) for k, s in sets.items())


def varied(rng, base, changes):
    words = list(base)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return words


def made_up_documents(seed):
    """Invented texts in clouds of near copies, some of which only a chain joins."""
    rng = random.Random(seed)
    texts = [None, "", " \n", "one", "One", "one two", "four words are here", "Four words are HERE", "é É x y z", "É É x y z"]
    shared = [f"common{i}" for i in range(12)]
    for _ in range(6):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([6, 40, 120]))]
        for _ in range(12):
            words = varied(rng, base, rng.randrange(4)) + shared * rng.randrange(2)
            texts.append(" ".join(words))
            if rng.random() < 0.3:
                base = words
    texts.append(" ".join(f"long{i % 5000}" for i in range(60_000)))
    texts.append(texts[-1] + " and one more")
    rng.shuffle(texts)
    return [(3 * i + 5, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("limit", [1 << 19, 1200])
def test_groups_are_those_of_all_pairs(spark, limit):
    rows = made_up_documents(limit)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n": F.lit("own"), "component_id": F.lit(0), "grams": F.lit(1)})
    got = similar_documents(docs, trie_shingles=limit)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect())) == plain_groups(rows)


def test_a_trie_takes_every_similar_set():
    import numpy as np

    rng = random.Random(5)
    for percent in (50, 80, 100):
        sets = [sorted(rng.sample(range(24), rng.randrange(8, 24))) for _ in range(80)]
        links = list(similar_groups([np.array(s) for s in sets], [len(s) for s in sets], percent))
        near = lambda a, b: similar(set(sets[a]), set(sets[b]), percent)
        joined = {frozenset(x) for x in links}
        assert groups_of(range(80), lambda a, b: frozenset((a, b)) in joined) == groups_of(range(80), near)


def test_parts_of_a_crowded_hub_find_chains(spark):
    # Each set resembles the next one only; a limit of one set per part deals neighbours apart.
    sets = [(i, 40, list(range(4 * i, 4 * i + 40))) for i in range(30)]
    from bizreport.llm.components import connected_components

    links = similar_sets(spark.createDataFrame(sets, "id long, n long, path array<long>"), 80, trie_shingles=300)
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_repeated_rows_missing_keys_and_empty_tables(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "A b c d e f"), (None, "x y"), (None, None), (2, "x y z"), (2, "p q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, similar_documents(docs).collect()), key=str)
    assert got == sorted([(5, 2, 5), (5, 2, 5), (None, 2, 5), (None, 1, None), (None, 0, None), (2, 1, 2), (2, 1, 2)], key=str)
    assert similar_documents(docs.limit(0)).count() == 0


def test_query_over_the_documents_table(spark):
    folder = data_dir("sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert sorted(map(tuple, document_groups(spark, folder).collect())) == plain_groups(rows)
