"""Exact round trip of token ids through the chunk files."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bizreport.llm.token_files import pack_ids, read_token_ids, unpack_ids, write_token_ids

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_planes_round_trip():
    for n in (0, 1, 7, 8, 9, 1000):
        ids = np.random.default_rng(n).integers(0, 1 << 32, n, np.uint32)
        assert unpack_ids(pack_ids(ids, 8)).tolist() == ids.tolist()


def test_documents_come_back_in_key_order(spark, tmp_path):
    texts = ["one two", None, "", "ñ 東京 <|endoftext|>", "long text \n" * 20_000, "same", "same"]
    rows = [(100 - i, t) for i, t in enumerate(texts * 5)] + [(None, "no key"), (7, "b"), (7, "a"), (7, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("key", F.lit("clashing name"))
    path = str(tmp_path / "ids")
    write_token_ids(docs, path, TOKENIZER, 2, chunk_ids=50, block_ids=16)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    start, want = 0, []
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((key, start, ids))
        start += len(ids)
    got = sorted(read_token_ids(spark, path).collect(), key=lambda r: r.start)
    assert [(r.key, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want
    index = spark.read.parquet(path + "/index").orderBy("start").collect()
    assert [r.start for r in index] == np.cumsum([0] + [r.n_tokens for r in index])[:-1].tolist()


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_ids(docs, str(tmp_path / "none"), TOKENIZER, 2)
    assert read_token_ids(spark, str(tmp_path / "none")).count() == 0
