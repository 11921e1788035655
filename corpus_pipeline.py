"""From raw documents to token ids: the corpus operators in the order in which a training set needs them.

Each stage takes the documents that the stage before it kept and returns
documents with the same columns; the last one adds their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreport.llm.batches import set_aside, stored
from bizreport.llm.byte_bpe import decode_ids, default_ranks, encode_texts
from bizreport.llm.decontamination import remove_contaminated
from bizreport.llm.language import held_out, keep_recognised, learn_languages
from bizreport.llm.repeats import cut_repeats, kept_text
from bizreport.llm.simhash import keep_one_per_group
from bizreport.sources import read_table

#: Repeated passages are cut from this length on: about fifty short words.
PASSAGE_BYTES = 250


def recognise_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; empty and letterless ones go."""
    return keep_recognised(docs, learn_languages(docs.filter(~held_out(0, 5))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the passages of ``PASSAGE_BYTES`` or more that also stand elsewhere."""
    renamed, columns = set_aside(docs, ["kept", "removed"])
    cut = cut_repeats(renamed, width=PASSAGE_BYTES)
    text = F.when(F.size("removed") > 0, kept_text()).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark items."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids; the text is what the ids decode to."""
    renamed, columns = set_aside(docs.drop("token_ids"), ["decoded"])
    decoded = decode_ids(encode_texts(renamed, default_ranks()), default_ranks())
    return decoded.withColumn("text", F.col("decoded").cast("string")).select(*columns, "token_ids")


STAGES = [
    ("language identification", recognise_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written to shared storage before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
