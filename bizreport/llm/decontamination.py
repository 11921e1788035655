"""Benchmark decontamination with suffix arrays of the training text.

The words of each batch of documents are a shard.  Its suffix array holds every
word position from which enough benchmark words follow; all others cannot start
a match.  Each suffix of each benchmark item is looked up by binary search,
which gives the places where its next 13 words stand verbatim.  From there each
match is followed both ways as far as the words agree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizreport.llm.batches import filtered, slices, text_bytes
from bizreport.llm.words import ALPHANUMERIC, word_hashes
from bizreport.sources import read_table

WINDOW_WORDS = 13
#: A document is contaminated if at least one in so many of its words is matched.
WORDS_PER_HIT = 20
#: Benchmark text sent to the executors at once; a larger benchmark is looked up block by block.
BLOCK_BYTES = 32 << 20

_MATCHES = "array<struct<start:int,end:int,item:string,item_start:int>>"
_ADDED = f"n_words long, matches {_MATCHES}, items array<string>"
#: Words compared at once when a match is followed.
_STEP = 64


@dataclass
class _Queries:
    """Distinct windows of benchmark items as keys of word numbers, with the items and places that have them.

    ``words`` holds the word numbers of all items, each item followed by -1.
    """

    vocabulary: np.ndarray
    keys: np.ndarray
    lengths: np.ndarray
    first_item: np.ndarray
    items: np.ndarray
    names: list[str]
    first_place: np.ndarray
    places: np.ndarray
    words: np.ndarray
    begins: np.ndarray


def _keys(numbers: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int, fill: int = 0) -> np.ndarray:
    """For each start the next word numbers as one sortable string; ``fill`` after ``lengths`` words."""
    offsets = np.arange(window)
    grid = numbers[np.minimum(starts[:, None] + offsets, len(numbers) - 1)].astype(">u4")
    grid[offsets >= lengths[:, None]] = fill
    return np.ascontiguousarray(grid).view(f"S{4 * window}").ravel()


def _queries(names: list[str], texts: list[bytes], window: int) -> _Queries:
    hashes, counts = word_hashes(texts, ALPHANUMERIC)
    vocabulary = np.unique(hashes)
    numbers = np.searchsorted(vocabulary, hashes) + 1
    ends = np.cumsum(counts)
    item = np.repeat(np.arange(len(texts)), counts)
    left = ends[item] - np.arange(len(hashes))  # words from here to the end of the item
    starts = np.flatnonzero((left >= window) | (left == counts[item]))
    lengths = np.minimum(left[starts], window)
    keys = _keys(numbers, starts, lengths, window) if len(starts) else np.zeros(0, f"S{4 * window}")
    distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
    pairs = np.unique(which.astype(np.int64) * max(len(texts), 1) + item[starts])
    owner, items = np.divmod(pairs, max(len(texts), 1))
    each = np.arange(len(distinct) + 1)
    order = np.argsort(which, kind="stable")
    shifted = np.arange(len(hashes)) + item + _STEP
    words = np.full(len(hashes) + len(texts) + 2 * _STEP, -1, np.int32)
    words[shifted] = numbers
    begins = ends - counts + np.arange(len(texts)) + _STEP
    return _Queries(
        vocabulary, distinct, lengths[first], np.searchsorted(owner, each), items, names,
        np.searchsorted(which[order], each), shifted[starts][order], words, begins,
    )


def _numbers(q: _Queries, hashes: np.ndarray) -> np.ndarray:
    """Each word's number in the benchmark, 0 for words that it lacks."""
    at = np.minimum(np.searchsorted(q.vocabulary, hashes), len(q.vocabulary) - 1)
    return np.where(q.vocabulary[at] == hashes, at + 1, 0)


def _occurrences(q: _Queries, numbers: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions in the shard at which query windows start, and the number of each one's window."""
    here = np.arange(len(numbers))
    stop = np.minimum.accumulate(np.where(numbers == 0, here, len(numbers))[::-1])[::-1]
    room = np.minimum(stop, np.repeat(np.cumsum(counts), counts)) - here  # benchmark words from here on, within the document
    suffixes = np.flatnonzero(room >= q.lengths.min())
    if not len(suffixes):
        return suffixes, suffixes
    keys = _keys(numbers, suffixes, room[suffixes], window)
    order = np.argsort(keys, kind="stable")
    array, keys = suffixes[order], keys[order]
    low = np.searchsorted(keys, q.keys)
    upper = q.keys.view(">u4").reshape(-1, window).copy()
    upper[np.arange(window) >= q.lengths[:, None]] = 0xFFFFFFFF
    high = np.searchsorted(keys, upper.view(q.keys.dtype).ravel(), side="right")
    found = high - low
    which = np.repeat(np.arange(len(q.keys)), found)
    rank = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)
    return array[rank], which


def _agreeing(doc: np.ndarray, at: int, words: np.ndarray, places: np.ndarray) -> tuple[int, np.ndarray]:
    """For how many words ``doc`` from ``at`` on agrees with ``words`` from the best of ``places`` on, and these places."""
    length = 0
    while True:
        step = max(1, min(_STEP, (1 << 20) // len(places)))
        same = words[places[:, None] + np.arange(length, length + step)] == doc[at + length : at + length + step]
        agreed = np.where(same.all(axis=1), step, same.argmin(axis=1))
        best = int(agreed.max())
        places, length = places[agreed == best], length + best
        if best < step:
            return length, places


def _longest(q: _Queries, numbers: np.ndarray, places: np.ndarray, which: np.ndarray) -> list[dict]:
    """Matches that cover all windows found at ``places`` of one document, each followed both ways.

    The next match always starts from the window that holds the first word not
    covered yet and reaches furthest, so long repetitive texts have no more
    matches than it takes to cover them.
    """
    order = np.lexsort((q.lengths[which], places))
    longest = order[np.flatnonzero(np.diff(places[order], append=-1))]
    places, which = places[longest], which[longest]
    ends = places + q.lengths[which]
    furthest = np.maximum.accumulate(np.where(ends == np.maximum.accumulate(ends), np.arange(len(ends)), 0))
    edge = np.full(_STEP, -2)
    doc = np.concatenate([edge, numbers, edge])
    found, done = [], 0
    while done < ends[furthest[-1]]:
        i = int(np.searchsorted(places, done, side="right")) - 1
        seed = furthest[i] if i >= 0 and ends[furthest[i]] > done else i + 1
        at, w = int(places[seed]), which[seed]
        right, there = _agreeing(doc, _STEP + at, q.words, q.places[q.first_place[w] : q.first_place[w + 1]])
        left, back = _agreeing(doc[::-1], len(doc) - _STEP - at, q.words[::-1], len(q.words) - there)
        first = len(q.words) - int(back.max()) - left
        item = int(np.searchsorted(q.begins, first, side="right")) - 1
        done = at + right
        found.append({"start": at - left, "end": done, "item": q.names[item], "item_start": first - int(q.begins[item])})
    return found


def _look_up(q: _Queries, texts: list[bytes], earlier: list, window: int) -> list[tuple]:
    """Per text: words, matches and items, with the matches and items found ``earlier``."""
    hashes, counts = word_hashes(texts, ALPHANUMERIC)
    ends = np.cumsum(counts)
    matches = [list(m) for m, _ in earlier]
    touched: list[set[str]] = [set(items) for _, items in earlier]
    if len(hashes) and len(q.keys):
        numbers = _numbers(q, hashes)
        places, which = _occurrences(q, numbers, counts, window)
        docs = np.searchsorted(ends, places, side="right")
        for pair in np.unique(docs * len(q.keys) + which):
            doc, w = divmod(int(pair), len(q.keys))
            touched[doc].update(q.names[i] for i in q.items[q.first_item[w] : q.first_item[w + 1]])
        order = np.argsort(docs, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(docs[order])) + 1) if len(order) else ():
            doc = int(docs[part[0]])
            first = ends[doc] - counts[doc]
            matches[doc] += _longest(q, numbers[first : ends[doc]], places[part] - first, which[part])
    place = lambda m: (m["start"], m["end"])
    return [(int(n), sorted(m, key=place), sorted(names)) for n, m, names in zip(counts, matches, touched)]


def find_matches(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add n_words, matches and items (ids as text) to each document.

    A match is a run of at least ``window`` words, or a whole shorter item,
    that stands in the document from word ``start`` to before word ``end`` and
    in ``item`` from word ``item_start`` on, and cannot be made longer there.
    Together the matches, which may overlap, cover every such run; words that
    several items or places share are given for one of them, and ``items`` has
    all.  Null and wordless texts have no words and match nothing; a null item
    id counts as ``null``.
    Columns of ``docs`` that have the name of an added one are replaced.
    """
    found = docs.drop("n_words", "matches", "items").selectExpr(
        "*", "0L AS n_words", f"CAST(array() AS {_MATCHES}) AS matches", "CAST(array() AS array<string>) AS items"
    )
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("null")).alias("name"), F.col(item_text).cast("binary").alias("raw"))
    total = rows.agg(F.sum(F.length("raw"))).first()[0] or 0
    blocks = math.ceil(total / block_bytes) or 1
    for block in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("name", "raw"), F.lit(blocks)) == block).collect()
        found = _with_block(found, [r.name for r in part], [bytes(r.raw or b"") for r in part], text, window)
    return found


def _with_block(found: DataFrame, names: list[str], texts: list[bytes], text: str, window: int) -> DataFrame:
    q = _queries(names, texts, window)
    shared = found.sparkSession.sparkContext.broadcast(tuple(vars(q).values()))
    columns = found.columns
    types = StructType.fromDDL(_ADDED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = _Queries(*shared.value)
        for batch in slices(batches, text):
            earlier = list(zip(batch.column(columns.index("matches")).to_pylist(), batch.column(columns.index("items")).to_pylist()))
            rows = _look_up(queries, text_bytes(batch.column(columns.index(text))), earlier, window)
            kinds = [batch.schema.field(columns.index(n)).type for n in types.names]
            arrays = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *arrays], names=columns)

    return found.mapInArrow(run, StructType([*found.schema.fields[:-3], *types.fields]))


def hit_words():
    """Number of words inside matches, each counted once."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    longer = lambda seen, m: F.struct(
        (seen["n"] + F.greatest(m["end"] - F.greatest(m["start"], seen["reach"]), F.lit(0))).alias("n"),
        F.greatest(seen["reach"], m["end"]).alias("reach"),
    )
    return F.aggregate("matches", start, longer, lambda seen: seen["n"].cast("long"))


def is_contaminated():
    """Whether matched words are at least one in ``WORDS_PER_HIT`` of all."""
    return (hit_words() > 0) & (WORDS_PER_HIT * hit_words() >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, *, text: str = "text") -> DataFrame:
    """The documents of ``docs`` that are not contaminated, with the columns they had."""
    return filtered(docs, lambda d: find_matches(d, benchmark, text=text), ~is_contaminated(), StructType.fromDDL(_ADDED).names)


def document_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document, and whether it is contaminated."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_matches(docs, read_table(spark, folder, "benchmark")).drop("text")
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
