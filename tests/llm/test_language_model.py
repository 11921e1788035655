"""Counts and probabilities against a plain model in dictionaries, over made-up texts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bizreport.llm import language_model
from bizreport.llm.language_model import MappedArrays, _discounts, learn_ngrams, score_texts

END = object()


def tokens(text):
    return [*(text or "").lower().split(), END]


def plain_model(texts):
    words = Counter(w for t in texts for w in tokens(t))
    pairs = Counter(p for t in texts for p in zip([END, *tokens(t)], tokens(t)))
    often = lambda c: [sum(n == k for n in c.values()) for k in (1, 2, 3, 4)]
    before, after, kinds = Counter(w for _, w in pairs), Counter(), defaultdict(Counter)
    for (v, _), n in pairs.items():
        after[v] += n
        kinds[v][min(n, 3)] += 1
    d, low = _discounts(often(pairs)), _discounts(often(before))
    off = lambda n, d: n - d[min(n, 3) - 1] if n else 0
    spread = sum(low[min(n, 3) - 1] for n in before.values()) / max(len(pairs), 1) if pairs else 1
    alone = lambda w: off(before[w], low) / max(len(pairs), 1) + spread / (len(words) + 1)

    def p(v, w):
        if not after[v]:
            return alone(w)
        return off(pairs[v, w], d) / after[v] + sum(d[k - 1] * n for k, n in kinds[v].items()) / after[v] * alone(w)

    return words, p


@pytest.mark.parametrize("part_bytes", [1 << 24, 200])
def test_scores_equal_the_plain_model(spark, part_bytes):
    rng = random.Random(9)
    some = ["a", "B", "cc", "é", "dd", "E", "f,", "gg", "h", "i"]
    texts = [" ".join(rng.choices(some, weights=range(1, 11), k=rng.choice([1, 5, 40]))) for _ in range(40)] + [None, "", " \n", "A a A a"]
    words, p = plain_model(texts)
    model = learn_ngrams(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), part_bytes=part_bytes)
    assert model.tokens == sum(words.values()) and model.vocabulary == len(words)
    assert abs(sum(p("a", w) for w in [*words, "unseen"]) - 1) < 1e-9
    asked = texts + ["new words a b", "a new", "zz"]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string").withColumn("score", F.lit("clashing name"))
    for r in score_texts(docs, model).collect():
        t = tokens(r.text)
        assert (r.n_tokens, r.n_known) == (len(t), sum(w in words for w in t))
        assert r.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (model.tokens + len(words) + 1)) for w in t))
        assert r.score == pytest.approx(sum(math.log10(p(v, w)) for v, w in zip([END, *t], t)), rel=1e-5)


def test_nothing_to_learn_or_to_score(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_texts(docs, learn_ngrams(docs.limit(0))).collect()}
    assert scores == {1: 0, 2: 0}
    assert score_texts(docs.limit(0), learn_ngrams(docs)).count() == 0


def test_few_arrays_are_open_at_once(tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "MOST_MAPPED", 3)
    for i in range(10):
        (tmp_path / f"a-{i}").write_bytes(i.to_bytes(8, "little"))
    arrays = MappedArrays(f"file://{tmp_path}")
    for _ in range(2):
        assert [int(arrays.get(f"a-{i}", "<i8")[0]) for i in range(10)] == list(range(10))
        assert len(arrays.maps) <= 3
