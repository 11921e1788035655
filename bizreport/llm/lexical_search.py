"""Ranked lexical search: for each item of a query set the documents that score highest on its terms.

A document is a vector of impacts, one for each query term in it: the term's
weight times its damped frequency.  The score of an item is the sum of the
impacts of its terms.  In each task the vectors are ordered by length and cut
into buckets.  By the Cauchy-Schwarz inequality an item needs no bucket, and
none after it, whose longest vector cannot reach the item's k-th best score.
Inside a bucket the impacts of the item's rarest terms are taken exactly and
what the rest of a vector can add is bounded by its remaining length.  Only
documents that can still reach the k-th best score are scored in full, in
integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bizreport.llm.batches import slices, stored, text_bytes
from bizreport.llm.words import ALPHANUMERIC, word_hashes
from bizreport.sources import read_table

BEST = 50
#: Query text sent to the executors at once; more of it is searched block by block.
BLOCK_BYTES = 32 << 20
BUCKET_DOCUMENTS = 1024
#: Terms of an item that are looked up before the rest is bounded.
EXACT_TERMS = 8
#: Impacts that a task holds at once.
HELD_IMPACTS = 1 << 21


def term_weight(documents: int, holders: int) -> int:
    """Weight of a term that ``holders`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def damped(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Frequencies that grow less and less with each repeat, the sooner the shorter the document; ``sizes`` has 100 for a mean one."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * sizes)


class Vectors:
    """Impact vectors of some documents in buckets of falling length."""

    def __init__(self, owners: np.ndarray, terms: np.ndarray, impacts: np.ndarray, documents: int):
        squares = np.bincount(owners, impacts.astype(np.float64) ** 2, documents)
        self.order = np.argsort(-squares, kind="stable")
        place = np.empty(documents, np.int64)
        place[self.order] = np.arange(documents)
        self.squares = squares[self.order]
        owners = place[owners]
        by_document = np.lexsort((terms, owners))
        self.terms, self.impacts = terms[by_document], impacts[by_document]
        self.starts = np.searchsorted(owners[by_document], np.arange(documents + 1))
        # The same impacts by bucket and term.
        by_term = np.lexsort((owners, terms, owners // BUCKET_DOCUMENTS))
        self.holders, self.held = owners[by_term], impacts[by_term]
        self.width = int(terms.max(initial=0)) + 1
        self.keys = self.holders // BUCKET_DOCUMENTS * self.width + terms[by_term]

    def scores(self, places: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; ``wanted`` marks the item's terms."""
        first, sizes = self.starts[places], self.starts[places + 1] - self.starts[places]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(first - ends + sizes, sizes)
        sums = np.append(0, np.cumsum(np.where(wanted[self.terms[at]], self.impacts[at], 0)))
        return sums[ends] - sums[ends - sizes]

    def search(self, terms: np.ndarray, wanted: np.ndarray, found: Best) -> None:
        """Offer ``found`` every document that may be among the best; ``terms`` come from rare to frequent."""
        first, rest = terms[:EXACT_TERMS], math.sqrt(max(len(terms) - EXACT_TERMS, 0))
        first = first[first < self.width]
        for start in range(0, len(self.order), BUCKET_DOCUMENTS):
            squares = self.squares[start : start + BUCKET_DOCUMENTS]
            if math.sqrt(len(terms) * squares[0]) * (1 + 1e-9) < found.least:
                return
            keys = start // BUCKET_DOCUMENTS * self.width + first
            low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
            at = np.concatenate([np.arange(a, b) for a, b in zip(low, high)]) if len(keys) else np.zeros(0, np.int64)
            places, impacts = self.holders[at] - start, self.held[at].astype(np.float64)
            exact, taken = np.bincount(places, impacts, len(squares)), np.bincount(places, impacts**2, len(squares))
            reach = exact + rest * np.sqrt(np.maximum(squares - taken, 0) + 1e-9 * squares)
            hopeful = np.flatnonzero(reach * (1 + 1e-9) >= found.least) + start
            if len(hopeful):
                scores = self.scores(hopeful, wanted)
                keep = scores >= found.least
                found.offer(scores[keep].tolist(), self.order[hopeful[keep]].tolist())


class Best:
    """The ``k`` highest scores above zero of one item with their documents; equal scores go to smaller keys, null ones last."""

    def __init__(self, k: int):
        self.k, self.least, self.rows, self.names = k, 1, [], []

    def offer(self, scores: list[int], documents: list[int]) -> None:
        names = [self.names[d] for d in documents]
        self.rows += [(-s, n is None, 0 if n is None else n) for s, n in zip(scores, names)]
        if len(self.rows) >= self.k:
            self.rows = sorted(self.rows)[: self.k]
            self.least = -self.rows[-1][0]


def _counted(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(key, n, terms, counts): words of each text, and the query terms in it by their places in ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches, "text"):
            hashes, counts = word_hashes(text_bytes(batch.column(1)), ALPHANUMERIC)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[at] == hashes
            pairs, times = np.unique(np.repeat(np.arange(len(counts)), counts)[hit] * len(known) + at[hit], return_counts=True)
            owner, terms = np.divmod(pairs, len(known))
            ends = pa.array(np.searchsorted(owner, np.arange(len(counts) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), *lists], names=["key", "n", "terms", "counts"])

    return docs.mapInArrow(run, StructType([docs.schema["key"], *StructType.fromDDL("n long, terms array<int>, counts array<int>").fields]))


def _best_of_block(counted: DataFrame, vocabulary: np.ndarray, items: dict[str | None, np.ndarray], k: int) -> DataFrame:
    """(item, key, score): the best documents that each task finds for each item, an array of places in ``vocabulary``."""
    documents, total = counted.filter("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1))).collect():
        holders[term] = held
    weights = np.array([term_weight(documents, h) for h in holders.tolist()], np.int64)
    rare_first = {name: terms[np.argsort(holders[terms], kind="stable")] for name, terms in items.items()}
    shared = counted.sparkSession.sparkContext.broadcast((rare_first, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        best = {name: Best(k) for name in items}
        wanted = np.zeros(len(weights), bool)

        def search(held: list[pa.RecordBatch]) -> None:
            key, n, terms, counts = (pa.concat_arrays(c) for c in zip(*(b.columns for b in held)))
            owners = np.repeat(np.arange(len(key)), terms.value_lengths().to_numpy())
            sizes = np.array([50 + 50 * x * documents // total for x in n.to_pylist()], np.int64)
            terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            vectors = Vectors(owners, terms, weights[terms] * damped(counts, sizes[owners]), len(key))
            names = key.to_pylist()
            for name, item in items.items():
                wanted[item] = True
                best[name].names = names
                vectors.search(item, wanted, best[name])
                wanted[item] = False

        held, impacts = [], 0
        for batch in batches:
            held.append(batch)
            impacts += len(batch.column(2).flatten())
            if impacts > HELD_IMPACTS:
                search(held)
                held, impacts = [], 0
        if held:
            search(held)
        for name, found in best.items():
            if found.rows:
                keys = pa.array([None if null else n for _, null, n in found.rows], kind)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys), pa.string()), keys, pa.array([-r[0] for r in found.rows])], names=["item", "key", "score"])

    kind = to_arrow_type(counted.schema["key"].dataType)
    return counted.filter(F.size("terms") > 0).mapInArrow(run, StructType([StructField("item", StringType()), counted.schema["key"], StructField("score", LongType())]))


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = BEST, *, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``k`` documents with the highest scores above zero for each item: item, rank from 1, key and score.

    Equal scores go to smaller keys, null keys last.  Null and wordless texts
    match nothing.  Items that share an id, null included, are one item with
    the terms of all.  Repeated documents are ranked row by row.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    rows = items.select(F.col(item).cast("string").alias("name"), F.col(item_text).cast("binary").alias("raw")).filter("raw IS NOT NULL").distinct()
    blocks = math.ceil((rows.agg(F.sum(F.length("raw"))).first()[0] or 0) / block_bytes) or 1
    found = None
    for block in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("name"), F.lit(blocks)) == block).collect()
        hashes, counts = word_hashes([bytes(r.raw) for r in part], ALPHANUMERIC)
        vocabulary, places = np.unique(np.append(hashes, np.uint64(0)), return_inverse=True)
        terms: dict[str | None, list[np.ndarray]] = {}
        for r, own in zip(part, np.split(places[:-1], np.cumsum(counts)[:-1])):
            terms.setdefault(r.name, []).append(own)
        asked = {name: np.unique(np.concatenate(own)) for name, own in terms.items()}
        best = _best_of_block(stored(_counted(texts, vocabulary), "search-terms"), vocabulary, asked, k)
        found = best if found is None else found.union(best)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key")))
    ranked = found.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select(F.col("item").cast(items.schema[item].dataType).alias(item), "rank", F.col("key").alias(key), "score")


def item_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty best documents for every benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
