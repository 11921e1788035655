"""Benchmark matches against a brute-force search over made-up texts."""

import random
import re

from pyspark.sql import functions as F

from bizreport.llm.decontamination import find_matches, hit_words, is_contaminated, remove_contaminated

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_search(text, items):
    w, hit, names = words(text), set(), set()
    for name, item in items:
        v = words(item)
        k = min(13, len(v))
        for j in range(len(v) - k + 1) if v else ():
            for i in range(len(w) - k + 1):
                if w[i : i + k] == v[j : j + k]:
                    hit |= set(range(i, i + k))
                    names.add(str(name))
    return len(w), len(hit), sorted(names)


def made_up():
    rng = random.Random(5)
    some = ["Ab", "cd", "é1", "x", "YY", "zebra", "ñu"]
    text = lambda n: "".join(rng.choice(some) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(rng.choice([3, 12, 13, 14, 40]))) for i in range(12)] + [(50, None), (51, "?!"), (52, "qq zebra"), (53, "a " * 30)]
    docs = [(i, text(rng.choice([0, 2, 13, 50, 200])) + (items[i % 12][1] if i % 2 else "")) for i in range(40)]
    docs += [(100, None), (101, ""), (102, "a " * 50), (103, "QQ. zebra"), (104, " "), (100, None), (105, "b " + "a " * 12 + "b")]
    return docs, items


def test_matches_equal_brute_force(spark):
    docs, items = made_up()
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("matches", F.lit("clashing name"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((d, *by_search(t, items)) for d, t in docs)
    for block in (1 << 20, 200):  # one block, and several
        found = find_matches(table, bench, block_bytes=block).select("doc_id", "n_words", hit_words().alias("n"), "items").collect()
        assert sorted((r.doc_id, r.n_words, r.n, list(r["items"])) for r in found) == want


def test_matches_are_verbatim_and_cannot_grow(spark):
    docs, items = made_up()
    docs += [(200, "zebra x " + "a " * 300), (201, f"x {items[4][1]} ñu {items[7][1]}")]
    texts, own = dict(items), {d: words(t) for d, t in docs}
    table, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    seen = 0
    for r in find_matches(table, bench).collect():
        w = own[r.doc_id]
        for m in r.matches:
            v, a, b, x = words(texts[int(m.item)]), m.start, m.end, m.item_start
            assert w[a:b] == v[x : x + b - a] and b - a >= min(13, len(v)) and m.item in r["items"]
            assert a == 0 or x == 0 or w[a - 1] != v[x - 1]
            assert b == len(w) or x + b - a == len(v) or w[b] != v[x + b - a]
            seen += 1
    assert seen > 20


def test_place_in_the_item(spark):
    item = " ".join(f"w{i}" for i in range(200))
    text = "so " + " ".join(f"W{i}" for i in range(50, 170)) + " on"
    found = find_matches(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([("q", item)], "item_id string, text string"))
    assert [tuple(m) for m in found.first().matches] == [(1, 121, "q", 50)]


def test_contaminated_documents_go_and_columns_stay(spark):
    docs, items = made_up()
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n_words", F.lit(7))
    bench = spark.createDataFrame(items, "item_id long, text string")
    kept = remove_contaminated(table, bench)
    assert kept.columns == table.columns and {r.n_words for r in kept.collect()} == {7}
    want = sorted(d for d, t in docs for n, h, _ in [by_search(t, items)] if not (h and 20 * h >= n))
    assert sorted(r.doc_id for r in kept.collect()) == want


def test_empty_tables(spark):
    docs, items = made_up()
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert find_matches(table.limit(0), bench).count() == 0
    assert find_matches(table, bench.limit(0)).filter(is_contaminated()).count() == 0
