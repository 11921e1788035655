"""Held-out accuracy on the test tables, and odd texts."""

from pyspark.sql import functions as F

from bizreport.llm.quality import document_quality, learn_quality, score_quality
from bizreport.sources import read_table
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    labels = read_table(spark, folder, "labels").filter("quality IS NOT NULL")
    rows = document_quality(spark, folder).filter("held_out").join(labels, "doc_id").select("quality", "predicted", "score").collect()
    assert sum(r.quality == r.predicted for r in rows) / len(rows) > 0.95
    bad, good = ([r.score for r in rows if r.quality == q] for q in (0, 1))
    assert sum(b < g for b in bad for g in good) / (len(bad) * len(good)) > 0.97


def test_odd_texts_and_nothing_to_learn(spark):
    rows = [(1, "fine words here", 1), (2, "BUY!! NOW!!", 0)] * 40
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, "fine words"), (5, "now!! " * 50_000)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_quality(odd.withColumn("score", F.lit("clashing name")), learn_quality(labelled)).collect()}
    assert got[1] == got[2] == got[3] and got[5] < 0.5 < got[4] and all(0 <= s <= 1 for s in got.values())
    weights = learn_quality(labelled.limit(0))
    assert {r.score for r in score_quality(odd, weights).collect()} == {0.5}
    assert score_quality(odd.limit(0), weights).count() == 0
