"""Cut passages and maximal repeats against brute force on made-up texts."""

import hashlib
import os
import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bizreport.llm.repeats import _contexts, cut_repeats, document_repeats, find_repeats, intervals, maximal_repeats, repeated_reach
from tests.conftest import data_dir


def by_counting(texts, width):
    seen = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - width + 1):
            if seen[t[i : i + width]] > 1:
                gone[i : i + width] = [True] * width
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def made_up():
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [text(n) for n in (89, 100, 101, 150, 700)]
    texts = [text(rng.choice([0, 30, 99, 300])) + rng.choice(passages) + text(rng.choice([0, 5, 200])) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1][:-1], "x" * 400, "xy" * 300, None, "", "a", passages[4] + passages[4]]
    return [(i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("most_runs", [1 << 14, 3])  # suffix arrays, and crowded anchors counted by hash
def test_cut_bytes_equal_brute_force(spark, most_runs):
    rows = made_up() + [(0, made_up()[0][1]), (None, "no key"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).withColumn("row", F.lit("clashing name")).withColumn("kept", F.lit(1))
    want = [(k, *w) for (k, _), w in zip(rows, by_counting([(t or "").encode() for _, t in rows], 100))]
    got = [
        (r.doc_id, len((r.text or "").encode()), sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept))
        for r in cut_repeats(docs, width=100, most_runs=most_runs).collect()
    ]
    assert Counter(got) == Counter(want)


def test_every_occurrence_of_a_repeat_is_listed(spark):
    docs = spark.createDataFrame(made_up(), "doc_id long, text string")
    texts = {i: (t or "").encode() for i, t in made_up()}
    runs, repeats = find_repeats(docs, width=100)
    ids = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"))
    found = {}
    for r in runs.join(repeats, ["anchor", "body"]).join(ids, "row").collect():
        found.setdefault((r.repeat, r.length), set()).add((r.doc_id, r.start + r.at))
    assert found
    for (_, length), places in found.items():
        strings = {texts[d][a : a + length] for d, a in places}
        assert len(strings) == 1 and len(places) > 1


def test_interval_tree():
    assert sorted(intervals([2, 3, 3, 0, 5], 1)) == [(2, 0, 3), (3, 1, 3), (5, 4, 5)]
    assert list(intervals([], 1)) == []


def test_maximal_repeats_differ_on_both_sides():
    rng = random.Random(8)
    for _ in range(30):
        texts = [("".join(rng.choice("ab") for _ in range(6)), "".join(rng.choice("ab") for _ in range(6))) for _ in range(12)]
        texts = sorted(set(texts))
        before, after = [a.encode() for a, _ in texts], [b.encode() for _, b in texts]
        want = {}
        for left in range(7):
            for right in range(1, 7):
                groups = {}
                for i, (a, b) in enumerate(texts):
                    groups.setdefault((a[:left], b[:right]), []).append(i)
                for g in groups.values():
                    ends = lambda side, n: len({side[i][n : n + 1] for i in g}) > 1 or n == 6
                    if left + right >= 5 and len(g) > 1 and ends(before, left) and ends(after, right):
                        want[left, right, tuple(g)] = 1
        got = [(a, b, tuple(sorted(g))) for a, b, g in maximal_repeats(before, after, 5)]
        assert sorted(got) == sorted(want)


def test_reach_equals_the_furthest_pairs():
    rng = random.Random(9)
    for _ in range(200):
        texts = list({("".join(rng.choices("ab", k=rng.randrange(7))), "c" + "".join(rng.choices("ab", k=rng.randrange(7)))) for _ in range(rng.randrange(2, 14))})
        before, after = [a.encode() for a, _ in texts], [b.encode() for _, b in texts]
        want = {}
        for i, (a, b) in enumerate(texts):
            for j, (c, d) in enumerate(texts):
                left, right = (len(os.path.commonprefix(pair)) for pair in ((a, c), (b, d)))
                if i != j and left + right >= 6:
                    want[i] = max(left, want.get(i, (0, 0))[0]), max(right, want.get(i, (0, 0))[1])
        assert repeated_reach(before, after, 6) == want


def test_a_common_passage_cut_off_at_different_places_is_quick():
    passage = random.Random(1).randbytes(1200)
    runs = [(passage[:600][::-1][: 1 + i % 336] + b"%d" % i, passage[600 : 664 + i // 49] + b"%d" % i) for i in range(16_384)]
    start = time.monotonic()
    reach = repeated_reach([a for a, _ in runs], [b for _, b in runs])
    assert time.monotonic() - start < 30
    assert len(reach) > 5000


def test_equal_rows_are_read_once(spark):
    text = random.Random(2).randbytes(300).hex()
    docs = spark.createDataFrame([(1, text)] * 50 + [(2, "x" + text)], "doc_id long, text string").repartition(5)
    keyed = docs.select(F.col("text").cast("binary").alias("text"), F.col("doc_id").alias("row"), F.lit(0).alias("check"))
    wanted = spark.createDataFrame([(1, 0, 5, 6, 50, False, 0, 10, 20)], "row long, check int, anchor long, body long, n long, crowded boolean, start int, left int, starts int")
    assert _contexts(keyed, wanted, 400).count() == 1


def test_query_over_the_documents_table(spark):
    folder = data_dir("sf0.001")
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    want = [(r.doc_id, n, gone, spans, hashlib.sha256(kept).hexdigest()) for r, (n, gone, spans, kept) in zip(rows, by_counting([(r.text or "").encode() for r in rows], 400))]
    got = document_repeats(spark, folder)
    assert sorted(tuple(r)[:5] for r in got.collect()) == sorted(want)


def test_documents_without_repeats_keep_their_text(spark, tmp_path):
    texts = {1: "made up, with a \ufffd sign", 2: "plain", 3: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id: r.text for r in document_repeats(spark, str(tmp_path)).collect()} == {k: t or "" for k, t in texts.items()}


def test_empty_table(spark):
    assert cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
