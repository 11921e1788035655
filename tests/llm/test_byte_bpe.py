"""Token ids of long and odd texts, and the way back to the same bytes."""

import os

from pyspark.sql import functions as F

from bizreport.llm.byte_bpe import decode_ids, encode_text, encode_texts, load_encoding, pieces

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TEXTS = [None, "", " ", "It's a test's  end \n\n now", "ñandú 東京 123abc!! ", "<|endoftext|>", "a\x1c b", "tab\t\tx  ", "don't  'suffer'  's"]


def test_pieces_do_not_change_the_ids():
    encoding = load_encoding(RANKS)
    text = "".join(t or "" for t in TEXTS) * 3
    for size in range(1, 40):
        cut = list(pieces(text, size))
        assert "".join(cut) == text
        assert [i for p in cut for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_long_blank_runs_are_encoded_like_short_ones():
    encoding = load_encoding(RANKS)
    for text in (" " * 200_000 + "x y", "a" + "\n" * 150_000, "b \t" * 10 + " " * 120_000 + "\nz"):
        assert encode_text(encoding, text).tolist() == encoding.encode_ordinary(text)
    assert encoding.decode(encode_text(encoding, "x" + " " * 3_000_000 + "y").tolist()) == "x" + " " * 3_000_000 + "y"


def test_round_trip(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS + TEXTS[:3])], "doc_id long, text string")
    docs = docs.withColumn("token_ids", F.lit("clashing name")).withColumn("decoded", F.lit(1))
    encoding = load_encoding(RANKS)
    for r in decode_ids(encode_texts(docs, RANKS), RANKS).collect():
        assert r.token_ids == encoding.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    assert decode_ids(encode_texts(docs.limit(0), RANKS), RANKS).count() == 0
