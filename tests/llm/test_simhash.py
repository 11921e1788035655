"""Fingerprints and near-duplicate groups against plain definitions."""

import random

import xxhash
from pyspark.sql import functions as F

from bizreport.llm.components import connected_components
from bizreport.llm.simhash import keep_one_per_group, near_duplicate_groups, near_fingerprints, simhash


def plain_simhash(text):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ")
    w = [x for x in w if x]
    shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    h = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups_of(nodes, linked):
    name = {x: x for x in nodes}

    def root(x):
        while name[x] != x:
            x = name[x]
        return x

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                low, high = sorted((root(a), root(b)))
                name[high] = low
    return {x: root(x) for x in nodes}


def test_fingerprint_follows_its_definition():
    for text in ("", "One", "one two", "É a B c É a b C", "a a a a a a", "x " * 500):
        assert simhash(text.encode()) == plain_simhash(text)


def test_links_join_the_same_groups_as_all_pairs(spark):
    rng = random.Random(3)
    prints = {0, 1, 3, -1, -2, 1 << 62, -(1 << 63)}
    for _ in range(25):
        x = rng.getrandbits(64)
        for _ in range(12):  # a cloud around x, often two bits apart
            prints.add((x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) & -(rng.random() < 0.7)) - (1 << 63))
    prints = sorted(prints)
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    for most in (0, 1, 2):
        near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= most
        want = groups_of(prints, near)
        for limit in (1000, 3):  # tables only, and crowded entries
            links = near_fingerprints(table, most, entry_limit=limit)
            assert all(near(r.a, r.b) or limit == 3 and most == 2 for r in links.collect())
            got = {r.node: r.component for r in connected_components(links).collect()}
            assert {p: got.get(p, p) for p in prints} == want


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1001 + i) for i in range(50)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {1000 + i: 1000 for i in range(51)}


def test_groups_of_documents(spark):
    rows = [(7, "a b c d"), (3, "A b  c\nd"), (9, None), (4, ""), (8, " "), (5, "other words here now"), (5, "other words here now"), (None, "x y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clashing name"))
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(7, 3), (3, 3), (9, 4), (4, 4), (8, 4), (5, 5), (5, 5), (None, None)], key=str)
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 4, 5, None}
    assert kept.count() == 4
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_stays_of_rows_with_the_same_or_no_key(spark):
    rows = [(1, "a b c d"), (1, "A b c d"), (2, "a b c d"), (2, "other words here now"), (None, "x y"), (None, "X y"), (None, "x y"), (None, "a b c d")]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.text.lower()) for r in kept), key=str) == [(1, "a b c d"), (2, "other words here now"), (None, "x y")]


def joins_of(df):
    """Names of the joins in the plan of ``df``, with their kinds."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [("Broadcast" in line, "Inner" in line) for line in plan.splitlines() if "Join" in line]


def test_fingerprints_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, f"a b c d {i // 2}") for i in range(20)], "doc_id long, text string")
    for df in (near_duplicate_groups(docs), near_fingerprints(docs.select(F.col("doc_id").alias("fp")))):
        joins = joins_of(df)
        assert (False, True) in joins and (True, True) not in joins


def test_kept_rows_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, f"a b c d {i // 2}") for i in range(20)], "doc_id long, text string")
    joins = joins_of(keep_one_per_group(docs))
    assert joins and not any(broadcast for broadcast, _ in joins)
