"""Text quality: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreport.llm.batches import slices, text_bytes, with_text_columns
from bizreport.llm.language import held_out
from bizreport.llm.words import ALPHANUMERIC, NOT_BLANK, mixed, word_hashes
from bizreport.sources import read_table

BUCKETS = 1 << 20
#: Labelled rows learned from at most, drawn by the hash of their key.
SAMPLE_ROWS = 10_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.5

_SIGNS = NOT_BLANK & ~ALPHANUMERIC
_SIGNS[65:91] = False


def features(texts: list[bytes], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word, run of signs, and pair of neighbours of either kind, and the text that each belongs to."""
    found, owners = [], []
    for seed, kind in enumerate((ALPHANUMERIC, _SIGNS)):
        h, counts = word_hashes(texts, kind)
        owner = np.repeat(np.arange(len(texts)), counts)
        pairs = owner[1:] == owner[:-1]
        found += [h + np.uint64(seed), mixed(h[:-1] * np.uint64(3) + h[1:] + np.uint64(seed))[pairs]]
        owners += [owner, owner[1:][pairs]]
    return (np.concatenate(found) % np.uint64(buckets)).astype(np.int32), np.concatenate(owners)


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], buckets: int = BUCKETS, epochs: int = EPOCHS) -> np.ndarray:
    """Weights, the last one constant, after going through ``rows`` (buckets, values, label) in order."""
    z, n = np.zeros(buckets + 1), np.zeros(buckets + 1)

    def weights(i) -> np.ndarray:
        return np.where(np.abs(z[i]) <= L1, 0, (np.sign(z[i]) * L1 - z[i]) / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

    for _ in range(epochs):
        for i, x, label in rows:
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    return weights(slice(None)).astype(np.float32)


def learn_quality(labelled: DataFrame) -> np.ndarray:
    """Weights learned from ``labelled(text, label)``, a bounded number of rows, in one task.

    Without rows all weights are zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in slices(batches, "text", 1 << 20):
            found, owner = features(text_bytes(batch.column(0)))
            for t, label in enumerate(batch.column(1).to_pylist()):
                i, counts = np.unique(found[owner == t], return_counts=True)
                x = np.append(counts / np.sqrt(max(counts.sum(), 1)), 1).astype(np.float32)
                rows.append((np.append(i, BUCKETS).astype(np.int32), x, label))
        order = np.random.default_rng(0).permutation(len(rows))
        yield pa.RecordBatch.from_arrays([pa.array([train([rows[i] for i in order]).tobytes()])], names=["weights"])

    one = labelled.select("text", F.col("label").cast("int")).sort(F.xxhash64("text"), "label").coalesce(1)
    found = one.mapInArrow(run, "weights binary").first()
    return np.frombuffer(found[0], np.float32) if found else np.zeros(BUCKETS + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, *, text: str = "text", score: str = "score") -> DataFrame:
    """Add the likelihood, 0 to 1, that a whole text has label 1.

    Null, empty and blank texts get the score of the constant weight.  A column
    already called ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def make():
        w = shared.value

        def compute(texts: list[bytes]) -> list[pa.Array]:
            found, owner = features(texts)
            total = np.bincount(owner, w[found], len(texts)) / np.sqrt(np.maximum(np.bincount(owner, minlength=len(texts)), 1))
            return [pa.array(1 / (1 + np.exp(-np.clip(total + w[-1], -35, 35))))]

        return compute

    return with_text_columns(docs, f"`{score}` double", make, text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labelled ones outside the held-out third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(~held_out(1, 3) & F.col("quality").isNotNull())
    sample = labels.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    weights = learn_quality(docs.join(F.broadcast(sample), "doc_id"))
    scored = score_quality(docs, weights)
    return scored.select("doc_id", held_out(1, 3).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
