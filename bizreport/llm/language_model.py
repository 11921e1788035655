"""Interpolated modified Kneser-Ney model of word pairs.

Spark counts words and pairs; every count table is stored as sorted hash arrays,
one part for each range of hashes, in shared storage.  Workers map the parts
into memory and find the counts of a text's pairs by binary search, so the model
may be far larger than a worker's memory.

A word is scored after the one before it:
``p(w|v) = (c(vw) - D) / c(v) + weight(v) * p(w)``, where ``p(w)`` goes by the
number of different words before w and is discounted and interpolated likewise
with equal chances for all words.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreport.llm.batches import slices, stored, text_bytes, with_text_columns
from bizreport.llm.language import held_out
from bizreport.llm.words import NOT_BLANK, mixed, word_hashes
from bizreport.sources import read_table
from bizreport.sources.store import ensure_checkpoint_dir

#: Text whose counts make one part of the model on average; a task holds one part at a time.
PART_BYTES = 16 << 20
#: Arrays that a worker keeps mapped; each holds a file open.
MOST_MAPPED = 500
#: Tokens tallied in a task before their counts are passed on.
TALLY = 4_000_000
#: Stands for the end of a text, and before its first word.
END = np.uint64(0x5BD1E995)


@dataclass
class NgramModel:
    """Where the parts lie, and what applies to all of them."""

    folder: str
    parts: int
    offsets: list[int]  # words in earlier parts
    tokens: int
    discounts: list[float]  # of pairs seen once, twice and more often
    lower_discounts: list[float]
    pairs: int
    spread: float  # share of p(w) that is dealt equally

    @property
    def vocabulary(self) -> int:
        return self.offsets[-1]


def _write(folder: str, name: str, array: np.ndarray) -> None:
    """Store an array; a repeated task replaces the file by the same one."""
    files, path = pyarrow.fs.FileSystem.from_uri(folder)
    attempt = f"{path}/{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(attempt) as out:
        out.write(np.ascontiguousarray(array).tobytes())
    files.move(attempt, f"{path}/{name}")


class MappedArrays:
    """Arrays of a model, mapped into memory on first use; at most ``MOST_MAPPED`` are open at once.

    Storage that is no file system is copied to local disk first; the copies
    go when the worker ends.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.maps: dict[str, np.ndarray] = {}
        self.copies: tempfile.TemporaryDirectory | None = None

    def get(self, name: str, kind: str) -> np.ndarray:
        if name not in self.maps:
            if len(self.maps) >= MOST_MAPPED:
                self.maps.clear()
            files, path = pyarrow.fs.FileSystem.from_uri(f"{self.folder}/{name}")
            if not isinstance(files, pyarrow.fs.LocalFileSystem):
                self.copies = self.copies or tempfile.TemporaryDirectory(prefix="ngrams-")
                local = os.path.join(self.copies.name, name)
                if not os.path.exists(local):
                    pyarrow.fs.copy_files(path, local, source_filesystem=files, destination_filesystem=pyarrow.fs.LocalFileSystem())
                path = local
            self.maps[name] = np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)
        return self.maps[name]


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Part of each hash; higher parts hold higher hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text with an end after each, and the text they belong to."""
    words, counts = word_hashes(texts, NOT_BLANK)
    return np.insert(words, np.cumsum(counts), END), np.repeat(np.arange(len(texts)), counts + 1)


def _before(tokens: np.ndarray, owner: np.ndarray, end) -> np.ndarray:
    """The token before each one; ``end`` before the first of a text."""
    before = np.roll(tokens, 1)
    before[np.flatnonzero(np.diff(owner, prepend=-1))] = end
    return before


def _rows(parts_of: np.ndarray, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with its keys and their values as bytes."""
    order = np.argsort(parts_of, kind="stable")
    parts_of, keys, values = parts_of[order], keys[order], values[order]
    first = np.flatnonzero(np.diff(parts_of, prepend=-1))
    cuts = list(zip(first.tolist(), [*first[1:].tolist(), len(keys)]))
    blobs = [pa.array([x[a:b].tobytes() for a, b in cuts], pa.binary()) for x in (keys, values)]
    return pa.RecordBatch.from_arrays([pa.array(parts_of[first], pa.int32()), *blobs], names=["part", "keys", "counts"])


def _tallied(docs: DataFrame, keys_of, part_of) -> DataFrame:
    """Counts of what ``keys_of()`` finds in the texts, one row for each part and some millions of tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, held, size = keys_of(), [], 0

        def counted() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return _rows(part_of(keys), keys, n.astype(np.uint32))

        for batch in slices(batches, "text", 4 << 20):
            held.append(find(text_bytes(batch.column(0))))
            size += len(held[-1])
            if size >= TALLY:
                yield counted()
                held, size = [], 0
        if size:
            yield counted()

    return docs.mapInArrow(run, "part int, keys binary, counts binary")


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a part in order, with their summed counts."""
    keys = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]])
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["counts"]])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order].astype(np.int64), first)


def _look_up(arrays: MappedArrays, parts: int, queries: np.ndarray, name: str, values: list[tuple[str, str]]) -> tuple[np.ndarray, ...]:
    """For sorted hashes: the place in its part or -1, and the values stored beside it, 0 if there is none."""
    cuts = np.searchsorted(_part(queries, parts), np.arange(parts + 1))
    place = np.full(len(queries), -1, np.int64)
    found = [np.zeros(len(queries), np.float64) for _ in values]
    for p in np.flatnonzero(np.diff(cuts)):
        q = slice(cuts[p], cuts[p + 1])
        stored_hashes = arrays.get(f"{name}-{p}", "<u8")
        if len(stored_hashes):
            at = np.minimum(np.searchsorted(stored_hashes, queries[q]), len(stored_hashes) - 1)
            hit = stored_hashes[at] == queries[q]
            place[q] = np.where(hit, at, -1)
            for out, (value, kind) in zip(found, values):
                out[q] = np.where(hit, arrays.get(f"{value}-{p}", kind)[at], 0)
    return place, *found


def _discounts(n: list[int]) -> list[float]:
    """What to take off counts of one, two and more, from how many keys have counts of one to four."""
    if not n[0]:
        return [0.5, 0.5, 0.5]
    y = n[0] / (n[0] + 2 * n[1])
    wanted = [k + 1 - (k + 2) * y * n[k + 1] / n[k] if n[k] else 0.5 for k in range(3)]
    return [min(max(d, 0.05), k + 0.95) for k, d in enumerate(wanted)]


def _discount(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3).astype(np.int64)]


def learn_ngrams(docs: DataFrame, *, text: str = "text", part_bytes: int = PART_BYTES) -> NgramModel:
    """Count the words and word pairs of all whole texts of ``docs``; null texts count as empty.

    Words are cut at ASCII white space and A-Z are lower-cased.  Repeated rows
    count each time.  The model lies in a new folder beside the session's
    checkpoints.
    """
    docs = docs.select(F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / part_bytes))
    shared = ensure_checkpoint_dir(docs.sparkSession)
    folder = ("file://" + shared.removeprefix("file:") if shared.startswith(("/", "file:/")) and "//" not in shared else shared) + f"/ngrams-{uuid.uuid4().hex}"
    files, path = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)

    def keep_words(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        hashes, counts = _merged(table)
        _write(folder, f"words-{key[0].as_py()}", hashes)
        _write(folder, f"counts-{key[0].as_py()}", counts)
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "size": [len(hashes)], "tokens": [int(counts.sum())]})

    words = _tallied(docs, lambda: lambda texts: _tokens(texts)[0], lambda h: _part(h, parts))
    sizes = {r.part: r for r in words.groupBy("part").applyInArrow(keep_words, "part int, size long, tokens long").collect()}
    for p in set(range(parts)) - set(sizes):
        for name in ("words", "counts"):
            _write(folder, f"{name}-{p}", np.zeros(0))
    offsets = np.cumsum([0] + [sizes[p].size if p in sizes else 0 for p in range(parts)])
    if offsets[-1] >= 1 << 32:
        raise ValueError("more than 4,294,967,295 different words: a pair would not fit 64 bits")

    def pairs_of():
        arrays = MappedArrays(folder)

        def find(texts: list[bytes]) -> np.ndarray:
            tokens, owner = _tokens(texts)
            distinct, which = np.unique(tokens, return_inverse=True)
            place = _look_up(arrays, parts, distinct, "words", [])[0]
            number = (place + offsets[_part(distinct, parts)]).astype(np.uint64)[which]
            return _before(number, owner, number[np.flatnonzero(tokens == END)[0]]) << np.uint64(32) | number

        return find

    def keep_pairs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys, counts = _merged(table)
        hashes = mixed(keys)
        order = np.argsort(hashes)
        _write(folder, f"pairs-{key[0].as_py()}", hashes[order])
        _write(folder, f"pair_counts-{key[0].as_py()}", counts[order].astype("<f4"))
        low = np.minimum(counts, 3)
        first, v = np.unique(keys >> np.uint64(32), return_inverse=True)
        second, before = np.unique(keys & np.uint64(0xFFFFFFFF), return_counts=True)
        # Of each word: occurrences as first word, different second words by count, different words before it.
        # As floats they round to seven digits where they are large, and never wrap around.
        facts = np.zeros((len(first) + len(second), 5), np.float32)
        facts[: len(first), 0] = np.bincount(v, counts)
        for k in (1, 2, 3):
            facts[: len(first), k] = np.bincount(v, low == k)
        facts[len(first) :, 4] = before
        number = np.concatenate([first, second])
        rows = _rows(np.searchsorted(offsets, number, side="right").astype(np.int32) - 1, number, facts)
        seen_often = pa.array([np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype("<i8").tobytes()], pa.binary())
        totals = pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), seen_often, seen_often], names=rows.schema.names)
        return pa.Table.from_batches([rows, totals])

    pairs = _tallied(docs, pairs_of, lambda k: _part(mixed(k), parts))
    facts = stored(pairs.groupBy("part").applyInArrow(keep_pairs, "part int, keys binary, counts binary"), "ngram-facts")
    tallies = [np.frombuffer(r["keys"], "<i8") for r in facts.filter("part = -1").select("keys").toLocalIterator()]
    discounts = _discounts(np.sum(tallies, axis=0).tolist() if tallies else [0] * 4)

    def keep_facts(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        p = key[0].as_py()
        total = np.zeros((offsets[p + 1] - offsets[p], 5))
        for number, values in zip(table["keys"], table["counts"]):
            at = (np.frombuffer(number.as_buffer(), np.uint64) - np.uint64(offsets[p])).astype(np.int64)
            np.add.at(total, at, np.frombuffer(values.as_buffer(), np.float32).reshape(-1, 5))
        _write(folder, f"after-{p}", total[:, 0].astype("<f4"))
        _write(folder, f"weight-{p}", (total[:, 1:4] @ discounts / np.maximum(total[:, 0], 1)).astype("<f4"))
        _write(folder, f"before-{p}", total[:, 4].astype("<f4"))
        often = np.bincount(np.minimum(total[:, 4], 5).astype(np.int64), minlength=6)
        return pa.table({"n": pa.array([often.tolist()], pa.list_(pa.int64())), "pairs": [int(total[:, 4].sum())]})

    kept = facts.filter("part >= 0").groupBy("part").applyInArrow(keep_facts, "n array<long>, pairs long").collect()
    often = np.sum([r.n for r in kept], axis=0).tolist() if kept else [0] * 6
    lower, total = _discounts(often[1:5]), sum(r.pairs for r in kept)
    spread = (lower[0] * often[1] + lower[1] * often[2] + lower[2] * sum(often[3:])) / total if total else 1.0
    return NgramModel(folder, parts, offsets.tolist(), sum(r.tokens for r in sizes.values()), discounts, lower, total, spread)


def score_texts(docs: DataFrame, model: NgramModel, *, text: str = "text") -> DataFrame:
    """Add n_tokens, n_known (tokens that the model has seen), base_score and score to each whole text.

    ``score`` is the log10 probability of the text with its end; ``base_score``
    that of its words one by one, by their add-one frequencies.  Null and empty
    texts are an end only.  Columns already called so are replaced.
    """
    m = dict(vars(model))
    vocabulary = model.vocabulary

    def make():
        arrays = MappedArrays(m["folder"])
        offsets = np.array(m["offsets"])
        values = [("counts", "<i8"), ("after", "<f4"), ("weight", "<f4"), ("before", "<f4")]

        def compute(texts: list[bytes]) -> list[pa.Array]:
            tokens, owner = _tokens(texts)
            distinct, which = np.unique(np.append(tokens, END), return_inverse=True)
            if vocabulary:
                place, count, after, weight, before = _look_up(arrays, m["parts"], distinct, "words", values)
            else:
                place, count, after, weight, before = np.full(len(distinct), -1), *np.zeros((4, len(distinct)))
            alone = np.maximum(before - _discount(before, m["lower_discounts"]), 0) / max(m["pairs"], 1) + m["spread"] / (vocabulary + 1)
            number = (place + offsets[_part(distinct, m["parts"])]).astype(np.uint64)
            w, v = which[:-1], _before(which[:-1], owner, which[-1])
            pair = mixed(number[v] << np.uint64(32) | number[w])
            known = np.flatnonzero((place[v] >= 0) & (place[w] >= 0))
            known = known[np.argsort(pair[known])]
            n = np.zeros(len(w))
            if len(known):
                n[known] = _look_up(arrays, m["parts"], pair[known], "pairs", [("pair_counts", "<f4")])[1]
            times = after[v]
            p = np.maximum(n - _discount(n, m["discounts"]), 0) / np.maximum(times, 1) + np.where(times > 0, weight[v], 1) * alone[w]
            base = np.log10((count[w] + 1) / (m["tokens"] + vocabulary + 1))
            total = lambda x: np.bincount(owner, x, minlength=len(texts))
            return [pa.array(total(None).astype(np.int64)), pa.array(total(count[w] > 0).astype(np.int64)), pa.array(total(base)), pa.array(total(np.log10(p)))]

        return compute

    return with_text_columns(docs, "n_tokens long, n_known long, base_score double, score double", make, text)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, by a model of those outside the held-out seventh."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn_ngrams(docs.filter(~held_out(2, 7)))
    return score_texts(docs, model).select(
        "doc_id", held_out(2, 7).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
