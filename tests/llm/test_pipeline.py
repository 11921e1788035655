"""The whole pipeline on a few made-up documents."""

import random

from corpus_pipeline import STAGES, run


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(6)
    speech = {"aa": ["kalo", "mita", "sen", "öli", "vatu", "rin"], "bb": ["the", "wor", "ding", "of", "queck", "zum"]}
    say = lambda lang, n: " ".join(rng.choices(speech[lang], k=n))
    item, shared = say("bb", 15), "\u00f6" + say("aa", 120)
    texts = {i: say("aa" if i % 2 else "bb", 80) for i in range(30)}
    texts |= {40: texts[3], 41: None, 42: "12 - 34", 43: item + " " + say("bb", 30), 44: say("aa", 50) + "\u00f6" + shared, 45: "\u00e4" + shared + say("aa", 70)}
    rows = [(i, t, ("aa", "bb")[i % 2 == 0] if i < 30 else None, "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r.doc_id: r for r in run(spark, str(tmp_path)).collect()}
    assert sorted(out) == [*range(30), 44, 45]
    assert all(out[i].text == texts[i] for i in range(30))
    assert shared not in out[44].text and shared not in out[45].text and out[45].n_chars == len(out[45].text)
    assert all(len(r.token_ids) for r in out.values())
    assert len(STAGES) == 5


def test_own_columns_and_empty_tables(spark, tmp_path):
    own = {"kept": "mine", "removed": 3, "decoded": "own", "set": 1.5}
    rows = [(i, " ".join(f"w{(i * k) % 41}" for k in range(30)), "aa", "s", 1, *own.values()) for i in range(1, 6)]
    names = ", ".join(["doc_id long, text string, lang string, source string, n_chars long", "kept string, removed int, decoded string, set double"])
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (spark.createDataFrame(rows, names), spark.createDataFrame([], names)):
        docs.write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
        out = run(spark, str(tmp_path))
        assert out.columns == [*docs.columns, "token_ids"]
        assert {tuple(r[5:9]) for r in out.collect()} == {tuple(own.values()) for _ in docs.take(1)}
