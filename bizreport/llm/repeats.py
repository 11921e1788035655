"""Passages that occur more than once in a corpus, found with enhanced suffix arrays.

Equal strings of ``width`` bytes have the same anchor: the 64-byte gram with
the smallest hash among those inside them.  So each document is cut into runs
of neighbouring strings with one anchor, and only runs that share an anchor can
repeat each other.  Equal runs are counted as one.  The runs of an anchor are
sorted by the text from the anchor on: a sparse suffix array.  A stack scan of
its common-prefix lengths gives the interval tree; within an interval the runs
are told apart by the text before the anchor.  Where these left extensions
begin to differ, a maximal repeat is found, with all runs that hold it.

Anchors with very many different runs are not gathered in one task: their
strings are counted by hash instead.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizreport.llm.batches import slices, stored, text_bytes
from bizreport.llm.words import mixed, polynomial
from bizreport.sources import read_table

WIDTH = 400
GRAM = 64
#: Different runs of one anchor that a task holds and compares, 12 MB of text; beyond it their strings are counted by hash.
MOST_RUNS = 1 << 14

_PIECE = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)
_RUNS = "row long, check int, anchor long, body long, start int, left int, starts int"


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors such that ``(sums[b] - sums[a]) * factors[a]`` hashes ``data[a:b]``."""
    up, down = polynomial(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
    return sums, down


def find_runs(text: bytes, width: int = WIDTH, gram: int = GRAM) -> list[np.ndarray]:
    """Anchor hash, hash of the covered bytes, first start, bytes before the anchor and number of starts of each run."""
    found = []
    for first in range(0, max(len(text) - width + 1, 0), _PIECE):
        data = np.frombuffer(text, np.uint8, min(_PIECE + width - 1, len(text) - first), first)
        n, span = len(data) - width + 1, width - gram + 1
        sums, down = _prefix_sums(data)
        h = mixed((sums[gram:] - sums[:-gram]) * down[: len(data) - gram + 1])
        keys = (h & ~_PLACE) | np.arange(len(h), dtype=np.uint64)
        # Smallest key of each window, from the minima towards both ends of blocks as long as a window.
        grid = np.append(keys, np.full(-len(keys) % span, ~np.uint64(0))).reshape(-1, span)
        ahead = np.minimum.accumulate(grid, axis=1).ravel()
        behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
        anchors = (np.minimum(behind[:n], ahead[span - 1 : span - 1 + n]) & _PLACE).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        ends = np.append(starts[1:], n)
        at = anchors[starts]
        body = mixed((sums[ends + width - 1] - sums[starts]) * down[starts]) + (at - starts).astype(np.uint64)
        found.append([h[at].view(np.int64), body.view(np.int64), starts + first, at - starts, ends - starts])
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 5


def intervals(lcp: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Intervals of a sorted list with common prefixes of at least ``least``, as (length, first, last).

    ``lcp[i]`` is the common prefix of entries i and i + 1.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*lcp, -1]):
        first = i
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            yield depth, first, i
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    if a == b:
        return len(a)
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low = 0
    while n - low > 1:  # a[:low] is common, a[:n] is not
        middle = (low + n) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            n = middle
    return low


def maximal_repeats(before: list[bytes], after: list[bytes], width: int = WIDTH) -> Iterator[tuple[int, int, list[int]]]:
    """Maximal repeats of at least ``width`` bytes around the common anchor of some runs.

    ``before`` holds the text before each anchor, read backwards, ``after`` the
    text from it on.  Yields the repeat's bytes before the anchor, its bytes
    from it on, and the runs that hold it.
    """
    order = sorted(range(len(after)), key=after.__getitem__)
    lcp = [_common(after[a], after[b]) for a, b in zip(order, order[1:])]
    for right, first, last in intervals(lcp, 1):
        if right + max(len(before[i]) for i in order[first : last + 1]) < width:
            continue
        members = sorted(range(first, last + 1), key=lambda i: before[order[i]])
        lefts = [_common(before[order[a]], before[order[b]]) for a, b in zip(members, members[1:])]
        for left, a, b in intervals(lefts, max(width - right, 0)):
            group = members[a : b + 1]
            if min(lcp[min(group) : max(group)]) == right:  # else a longer interval has all of them
                yield left, right, [order[i] for i in group]


class _Lowest:
    """Smallest value of any stretch of a list."""

    def __init__(self, values: list[int]):
        self.levels, step = [values], 1
        while 2 * step <= len(values):
            last = self.levels[-1]
            self.levels.append([min(a, b) for a, b in zip(last, last[step:])])
            step *= 2

    def between(self, first: int, end: int) -> int:
        level = (end - first).bit_length() - 1
        return min(self.levels[level][first], self.levels[level][end - (1 << level)])


def repeated_reach(before: list[bytes], after: list[bytes], width: int = WIDTH) -> dict[int, tuple[int, int]]:
    """How far the repeats of at least ``width`` bytes reach before and after the common anchor, for the runs that hold any.

    The runs of an interval are kept in the order of their left extensions.
    When intervals join, each run of the smaller ones is compared with its two
    neighbours in the largest: any other run there shares no more with it.
    """
    order = sorted(range(len(after)), key=after.__getitem__)
    lcp = [_common(after[a], after[b]) for a, b in zip(order, order[1:])]
    by_left = sorted(range(len(before)), key=before.__getitem__)
    rank = [0] * len(before)
    for r, i in enumerate(by_left):
        rank[i] = r
    lefts = _Lowest([_common(before[a], before[b]) for a, b in zip(by_left, by_left[1:])])
    reach: dict[int, tuple[int, int]] = {}
    joined: dict[int, tuple[int, list[int]]] = {}  # first entry of an interval: its last one, and the left ranks of its runs
    for right, first, last in intervals(lcp, 1):
        parts, at = [], first
        while at <= last:
            end, ranks = joined.pop(at, None) or (at, [rank[order[at]]])
            parts.append(ranks)
            at = end + 1
        parts.sort(key=len, reverse=True)
        whole = parts[0]
        for r in (r for part in parts[1:] for r in part):
            place = bisect(whole, r)
            for a, b in [*((whole[place - 1], r) for _ in range(place > 0)), *((r, whole[place]) for _ in range(place < len(whole)))]:
                left = lefts.between(a, b)
                if left + right >= width:
                    for i in (by_left[a], by_left[b]):
                        known = reach.get(i, (0, 0))
                        reach[i] = max(left, known[0]), max(right, known[1])
            whole.insert(place, r)
        joined[first] = last, whole
    return reach


def _row_hashes(key: str, text: str) -> tuple[Column, Column]:
    """Two hashes that stand for a row; equal rows share them, and share all results."""
    return F.xxhash64(key, text), F.hash(text, key)


def _runs(keyed: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            found = [find_runs(t, width) for t in text_bytes(batch.column(0))]
            source = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            rows = [batch.column(i).take(pa.array(source)) for i in (1, 2)]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            arrays = [pa.array(np.concatenate(x), k) for x, k in zip(zip(*found), kinds)]
            yield pa.RecordBatch.from_arrays([*rows, *arrays], names=[f.split()[0] for f in _RUNS.split(", ")])

    return keyed.mapInArrow(run, _RUNS)


def _contexts(keyed: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The text on both sides of the anchor for the ``wanted`` runs, read from one document each."""
    lists = wanted.groupBy("row", "check").agg(F.collect_list(F.struct("anchor", "body", "n", "crowded", "start", "left", "starts")).alias("runs"))
    once = keyed.groupBy("row", "check").agg(F.any_value("text").alias("text"))  # equal rows are read as one
    joined = once.join(lists, ["row", "check"]).select("text", "runs")
    names = ["anchor", "body", "n", "crowded", "left", "starts", "context"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            runs = batch.column(1)
            flat = runs.flatten()
            texts = text_bytes(batch.column(0))
            owner = np.repeat(np.arange(len(texts)), runs.value_lengths().to_numpy())
            start, starts = (flat.field(n).to_numpy() for n in ("start", "starts"))
            cut = [texts[o][s : s + n + width - 1] for o, s, n in zip(owner.tolist(), start.tolist(), starts.tolist())]
            yield pa.RecordBatch.from_arrays([*(flat.field(n) for n in names[:-1]), pa.array(cut, pa.binary())], names=names)

    return joined.mapInArrow(run, "anchor long, body long, n long, crowded boolean, left int, starts int, context binary")


_FOUND = "anchor long, body long, at int, length int, repeat long"
_SPANS = "anchor long, body long, spans array<struct<at:int,length:int>>"


def _repeats_of(group: list[tuple], width: int) -> Iterator[tuple[int, int, int, int]]:
    """Of the runs of one anchor: each repeat in each run, as (run, at, length, name)."""
    for i, (_, body, n, _, text) in enumerate(group):
        if n > 1:
            yield i, 0, len(text), body
    before = [text[:left][::-1] for _, _, _, left, text in group]
    after = [text[left:] for _, _, _, left, text in group]
    for left, right, runs in maximal_repeats(before, after, width):
        _, _, _, offset, text = group[runs[0]]
        name = xxhash.xxh64_intdigest(text[offset - left : offset + right]) - (1 << 63)
        for i in runs:
            yield i, group[i][3] - left, left + right, name


def _compared(contexts: DataFrame, width: int, listed: bool) -> DataFrame:
    """Repeats among the runs of each anchor: one by one, or the span that they cover together in each run.

    An anchor's runs come together and are bounded in number.
    """

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        held: list[tuple] = []
        for batch in batches:
            for r in zip(*(c.to_pylist() for c in batch.columns)):
                if held and held[-1][0] != r[0]:
                    yield held
                    held = []
                held.append(r)
        if held:
            yield held

    schema = StructType.fromDDL(_FOUND if listed else _SPANS)
    kinds = [pa.int64(), pa.int64(), *([pa.int32(), pa.int32(), pa.int64()] if listed else [pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32())]))])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        table = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=schema.names)
        for group in groups(batches):
            if listed:
                out += [(*group[i][:2], at, length, name) for i, at, length, name in _repeats_of(group, width)]
            else:
                reach = repeated_reach([r[4][: r[3]][::-1] for r in group], [r[4][r[3] :] for r in group], width)
                reach |= {i: (r[3], len(r[4]) - r[3]) for i, r in enumerate(group) if r[2] > 1}  # the run itself stands in several places
                out += [(*group[i][:2], [{"at": group[i][3] - left, "length": left + right}]) for i, (left, right) in reach.items()]
            if len(out) > 50_000:
                yield table()
                out = []
        if out:
            yield table()

    columns = contexts.select("anchor", "body", "n", "left", "context")
    return columns.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, schema)


def _counted(contexts: DataFrame, width: int) -> DataFrame:
    """Repeated strings of ``width`` bytes among runs of crowded anchors, by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "context", 1 << 18):
            texts, starts = text_bytes(batch.column(3)), batch.column(4).to_numpy()
            source = np.repeat(np.arange(len(texts)), starts)
            at = [np.arange(n) for n in starts]
            hashed = [_prefix_sums(np.frombuffer(t, np.uint8)) for t in texts]
            grams = [mixed((sums[width:] - sums[:-width]) * down[: n]) for (sums, down), n in zip(hashed, starts)]
            own = [batch.column(i).take(pa.array(source)) for i in range(3)]
            arrays = [pa.array(np.concatenate(at), pa.int32()), pa.array(np.concatenate(grams).view(np.int64))]
            yield pa.RecordBatch.from_arrays([*own, *arrays], names=["anchor", "body", "n", "at", "repeat"])

    strings = contexts.select("anchor", "body", "n", "context", "starts").mapInArrow(run, "anchor long, body long, n long, at int, repeat long")
    strings = stored(strings, "repeat-strings")
    again = strings.groupBy("anchor", "repeat").agg(F.sum("n").alias("n")).filter("n > 1").drop("n")
    return strings.join(again, ["anchor", "repeat"]).select("anchor", "body", "at", F.lit(width).alias("length"), "repeat")


def _candidates(docs: DataFrame, key: str, text: str, width: int, most_runs: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All runs with their places; those whose anchor has no other run but stands in several places; the text of all others that share one."""
    row, check = _row_hashes(key, text)
    keyed = docs.select(F.col(text).cast("binary").alias("text"), row.alias("row"), check.alias("check"))
    runs = stored(_runs(keyed, width), "repeat-runs")
    # Equal runs have equal text, so any of their places will do.
    place = [F.any_value(c).alias(c) for c in ("row", "check", "start", "left", "starts")]
    bodies = runs.groupBy("anchor", "body").agg(F.count(F.lit(1)).alias("n"), *place)
    sizes = bodies.groupBy("anchor").agg(F.count(F.lit(1)).alias("bodies"), F.sum("n").alias("total")).filter("total > 1").drop("total")
    sized = stored(bodies.join(sizes, "anchor").withColumn("crowded", F.col("bodies") > most_runs), "repeat-bodies")
    contexts = stored(_contexts(keyed, sized.filter("bodies > 1"), width), "repeat-contexts")
    whole = sized.filter("bodies = 1").select("anchor", "body", (F.col("starts") + width - 1).alias("length"))
    return runs, whole, contexts


def find_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", width: int = WIDTH, most_runs: int = MOST_RUNS) -> tuple[DataFrame, DataFrame]:
    """All repeats of at least ``width`` bytes: (runs, repeats).

    ``repeats`` has a row for each repeat and run that holds it: anchor, body,
    at (bytes after the run's start), length, repeat (hash that names it).
    ``runs`` has the places of each anchor and body in the documents.  Joined,
    they list every occurrence of every repeat.  A repeat longer than a run
    comes as a chain of overlapping ones.
    """
    runs, whole, contexts = _candidates(docs, key, text, width, most_runs)
    found = _compared(contexts.filter("NOT crowded"), width, listed=True).union(_counted(contexts.filter("crowded"), width))
    return runs, whole.select("anchor", "body", F.lit(0).alias("at"), "length", F.col("body").alias("repeat")).union(found)


def cut_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", width: int = WIDTH, most_runs: int = MOST_RUNS) -> DataFrame:
    """Add removed (byte spans, end excluded) and kept (the other bytes, binary) to each row of ``docs``.

    A byte is removed if a string of ``width`` bytes over it also starts
    anywhere else, in the same document or another; matches never cross
    documents.  Null texts count as empty.  Repeated rows are copies of each
    other and lose all that is long enough.  Columns already called removed or
    kept are replaced.
    """
    docs = docs.drop("removed", "kept")
    runs, whole, contexts = _candidates(docs, key, text, width, most_runs)
    crowded = _counted(contexts.filter("crowded"), width).groupBy("anchor", "body").agg(F.collect_set(F.struct("at", "length")).alias("spans"))
    whole = whole.select("anchor", "body", F.array(F.struct(F.lit(0).alias("at"), "length")).alias("spans"))
    # Stored, so that Spark can split a run that stands in very many places when it joins them.
    spans = stored(whole.union(_compared(contexts.filter("NOT crowded"), width, listed=False)).union(crowded), "repeat-spans")
    places = runs.select("row", "check", "anchor", "body", "start").join(spans, ["anchor", "body"])
    lists = places.groupBy(F.col("row").alias("_row"), F.col("check").alias("_check")).agg(F.collect_list(F.struct("start", "spans")).alias("_found"))
    joined = docs.withColumns(dict(zip(("_row", "_check"), _row_hashes(key, text)))).join(lists, ["_row", "_check"], "left")
    joined = joined.select(*docs.columns, "_found")
    added = StructType.fromDDL("removed array<struct<start:int,end:int>>, kept binary")
    names = [*docs.columns, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 1 << 20):
            texts, removed, kept = text_bytes(batch.column(names.index(text))), [], []
            for data, found in zip(texts, batch.column(batch.num_columns - 1)):
                edges = np.zeros(len(data) + 1, np.int32)
                if found.is_valid:
                    inner = found.values.field("spans")
                    start = np.repeat(found.values.field("start").to_numpy(), inner.value_lengths().to_numpy())
                    a = start + inner.flatten().field("at").to_numpy()
                    np.add.at(edges, a, 1)
                    np.add.at(edges, a + inner.flatten().field("length").to_numpy(), -1)
                gone = np.cumsum(edges[:-1]) > 0
                turns = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
                removed.append([{"start": s, "end": e} for s, e in zip(turns[::2], turns[1::2])])
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            arrays = [pa.array(removed, spans_type), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], names=names)

    return joined.mapInArrow(run, StructType([*docs.schema.fields, *added.fields]))


def kept_text() -> Column:
    """The kept bytes as text; characters cut in two go with the removed part."""
    return F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once all repeated passages are cut."""
    return cut_repeats(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.when(F.size("removed") > 0, kept_text()).otherwise(F.coalesce("text", F.lit(""))).alias("text"),
    )
