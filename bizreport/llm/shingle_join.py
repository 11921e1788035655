"""Near-duplicate groups by word-shingle Jaccard similarity, joined in prefix trees.

Shingles are ordered from rare to frequent over the whole corpus.  Two similar
sets then share one of their first shingles, so a set only meets those that
have such a first shingle in common with it.  Where they meet, the sets are
stored in a trie.  A set walks down the trie and adds up what it shares with
each stretch, once for all sets behind it; a branch is left as soon as what
remains in it cannot make up the similarity.

All sets that share first shingles meet at the smallest of them, the hub.  If
too many meet at one hub, they are dealt into parts that all hold the hub; only
what is not joined to the hub's group there goes on to the other parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizreport.llm.batches import slices, stored, text_bytes
from bizreport.llm.components import connected_components
from bizreport.llm.words import NOT_BLANK, mixed, word_hashes
from bizreport.sources import read_table

SHINGLE_WORDS = 5
#: Sets are linked when the intersection is at least so many hundredths of the union.
PERCENT = 80
#: Shingles that meet in one trie; each set counts for ``SET_WEIGHT`` more.
TRIE_SHINGLES = 1 << 19
SET_WEIGHT = 256

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[bytes], words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the distinct word shingles of each text; fewer words make one shingle, none an empty set."""
    hashes, counts = word_hashes(texts, NOT_BLANK)
    with np.errstate(over="ignore"):
        rolled = np.full(max(len(hashes) - words + 1, 0), words, np.uint64)
        for i in range(words):
            rolled = rolled * _FACTOR + hashes[i : i + len(rolled)]
        rolled = mixed(rolled)
        sets = []
        for end, n in zip(np.cumsum(counts).tolist(), counts.tolist()):
            if n >= words:
                s = np.sort(rolled[end - n : end - words + 1])
                sets.append(s[np.diff(s, prepend=~s[:1]) != 0])
            else:
                short = np.full(min(n, 1), n, np.uint64)
                for h in hashes[end - n : end]:
                    short = short * _FACTOR + h
                sets.append(mixed(short))
    return sets


class _Stretch:
    """Shingles between two branchings of a trie, with the sets that end after them."""

    __slots__ = ("above", "below", "ends", "grams", "least", "left", "rest")

    def __init__(self, grams: np.ndarray, above: _Stretch | None):
        self.grams, self.above = grams, above
        self.below: dict[int, _Stretch] = {}
        self.ends: list[int] = []
        self.least, self.rest, self.left = 1 << 62, 0, 0  # smallest set, most shingles and number of sets from here on


class Trie:
    """Sets as paths of shingles in one order for all; ``sizes`` may count shingles that no other set has and no path holds."""

    def __init__(self, paths: list[np.ndarray], sizes: list[int], percent: int):
        self.sizes, self.percent = sizes, percent
        self.root = _Stretch(np.zeros(0, np.int64), None)
        for number, path in enumerate(paths):
            self._add(number, path)

    def _add(self, number: int, path: np.ndarray) -> None:
        node, at, passed = self.root, 0, [(self.root, 0)]
        while at < len(path):
            child = node.below.get(int(path[at]))
            if child is None:
                child = node.below[int(path[at])] = _Stretch(path[at:], node)
            n = min(len(child.grams), len(path) - at)
            differ = np.flatnonzero(child.grams[:n] != path[at : at + n])
            n = int(differ[0]) if len(differ) else n
            if n < len(child.grams):  # branches off inside the stretch
                upper = _Stretch(child.grams[:n], node)
                upper.least, upper.left, upper.rest = child.least, child.left, child.rest + len(child.grams) - n
                node.below[int(path[at])] = upper
                child.grams, child.above = child.grams[n:], upper
                upper.below[int(child.grams[0])] = child
                child = upper
            node, at = child, at + n
            passed.append((node, at))
        node.ends.append(number)
        for node, at in passed:
            node.least, node.rest, node.left = min(node.least, self.sizes[number]), max(node.rest, len(path) - at), node.left + 1

    def take(self, path: np.ndarray, size: int) -> list[int]:
        """Remove the sets similar to the given one and return their numbers."""
        own, found, ahead = np.sort(path), [], [(self.root, 0)]
        while ahead:
            node, shared = ahead.pop()
            if not node.left:
                continue
            if len(node.grams):
                at = np.searchsorted(own, node.grams)
                at[at == len(own)] = 0
                shared += int(np.count_nonzero(own[at] == node.grams))
            if (100 + self.percent) * (shared + node.rest) < self.percent * (size + node.least):
                continue
            similar = [i for i in node.ends if (100 + self.percent) * shared >= self.percent * (size + self.sizes[i])]
            if similar:
                found += similar
                node.ends = [i for i in node.ends if i not in similar]
                up: _Stretch | None = node
                while up is not None:
                    up.left -= len(similar)
                    up = up.above
            ahead += [(child, shared) for child in node.below.values()]
        return found


def similar_groups(paths: list[np.ndarray], sizes: list[int], percent: int = PERCENT) -> Iterator[tuple[int, int]]:
    """Links (first, other) that join each group of sets connected by similarity."""
    trie = Trie(paths, sizes, percent)
    grouped = [False] * len(paths)
    for first in range(len(paths)):
        if grouped[first]:
            continue
        ahead = [first]
        while ahead:
            i = ahead.pop()
            for j in trie.take(paths[i], sizes[i]):
                if j != first:
                    yield first, j
                    if not grouped[j]:
                        ahead.append(j)
                grouped[j] = True


def kept(df: DataFrame, label: str) -> DataFrame:
    """Store ``df`` and let go of the shuffle files that earlier steps left: Spark deletes them once the JVM has collected their plans."""
    out = stored(df, label)
    df.sparkSession.sparkContext._jvm.System.gc()
    return out


def _sets_of(docs: DataFrame, words: int, fields: str) -> DataFrame:
    """``docs(key, text)`` with the shingle set of each text: its size n, two hashes set and check, and its shingles grams, as ``fields`` names them."""
    names = ["key", *(f.split()[0] for f in fields.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            sets = shingle_sets(text_bytes(batch.column(1)), words)
            hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64).reshape(-1, 2)
            made = {"key": batch.column(0), "n": pa.array([len(s) for s in sets], pa.int64()), "set": pa.array(hashes[:, 0]), "check": pa.array(hashes[:, 1])}
            if "grams" in names:
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                made["grams"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([made[n] for n in names], names=names)

    return docs.mapInArrow(run, StructType([docs.schema["key"], *StructType.fromDDL(fields).fields]))


def _sampled_shingles(docs: DataFrame, words: int, share: float) -> DataFrame:
    """(set, gram) for the shingles whose hashes are in the lowest ``share`` of all."""
    limit = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            sets = shingle_sets(text_bytes(batch.column(0)), words)
            low = [s[: np.searchsorted(s, limit, side="right")] for s in sets]
            hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)[::2]
            arrays = [pa.array(np.repeat(hashes, [len(s) for s in low])), pa.array(np.concatenate(low).view(np.int64))]
            yield pa.RecordBatch.from_arrays(arrays, names=["set", "gram"])

    return docs.select("text").mapInArrow(run, "set long, gram long")


def _ordered(sets: DataFrame, percent: int) -> DataFrame:
    """(id, n, path): of each set the shingles that others have too, from rare to frequent; sets that have too few of them are left out."""
    grams = sets.select("id", F.explode("grams").alias("gram"))
    shared = kept(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("held")).filter("held > 1"), "shingle-counts")
    paths = grams.join(shared, "gram").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("held", "gram"))).alias("path"))
    return paths.join(sets.select("id", "n"), "id").filter(100 * F.size("path") >= percent * F.col("n")).select("id", "n", F.col("path.gram").alias("path"))


def _joined(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the similar sets (id, n, path) of each place; the sets of one place are bounded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def grouped() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns[:3]), (x.values.to_numpy() for x in batch.column(3)))

        for _, rows in groupby(grouped(), itemgetter(0)):
            _, ids, sizes, paths = zip(*rows)
            links = [(ids[i], ids[j]) for i, j in similar_groups(paths, sizes, percent)] if len(ids) > 1 else []
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])

    return members.select("place", "id", "n", "path").repartition("place").sortWithinPartitions("place").mapInArrow(run, "a long, b long")


def _dealt(number: Column) -> Column:
    """One of ``number`` parts for each set."""
    return F.pmod(F.xxhash64("id"), number)


def _every(number: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), number - 1)


def similar_sets(paths: DataFrame, percent: int = PERCENT, trie_shingles: int = TRIE_SHINGLES) -> DataFrame:
    """Links (a, b) that connect all of ``paths(id, n, path)`` whose similarity is at least ``percent``.

    Sets in one group need not be linked pair by pair.
    """
    size = F.size("path")
    # One of these is shared with each similar set; the n - size shingles that no other set has come before them.
    firsts = F.slice("path", 1, (F.floor(F.col("n") * (100 - percent) / 100) + 1 - (F.col("n") - size)).cast("int"))
    starts = kept(paths.select("id", (size + SET_WEIGHT).alias("weight"), F.explode(firsts).alias("gram")), "shingle-starts")
    hubs = starts.groupBy("gram").agg(F.min("id").alias("hub"), F.max("id").alias("last")).filter("hub < last").select("gram", "hub")
    met = starts.join(hubs, "gram").select("hub", "id", "weight").distinct()
    parts = F.ceil(F.sum("weight") / trie_shingles).alias("parts")
    members = kept(met.join(met.groupBy("hub").agg(parts), "hub"), "shingle-members")
    part = F.explode(F.when(F.col("id") == F.col("hub"), _every(F.col("parts"))).otherwise(F.array(_dealt(F.col("parts"))))).alias("part")
    placed = members.select("hub", "id", "parts", part)
    links = kept(_joined(placed.select(F.struct("hub", "part").alias("place"), "id").join(paths, "id"), percent), "shingle-links")
    crowded = placed.filter("parts > 1")
    if crowded.isEmpty():
        return links
    # Pairs that were dealt into different parts and are not yet in one group: all of a part meet all that stand apart from the hub.
    groups = kept(connected_components(links), "shingle-groups")
    group = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
    apart = (
        members.filter("parts > 1").join(group("id"), "id", "left").join(group("hub"), "hub", "left")
        .filter(F.coalesce("id_group", "id") != F.coalesce("hub_group", "hub"))
    )
    apart = kept(apart.select("hub", "id", "parts", "weight"), "shingle-apart")
    blocks = apart.groupBy("hub").agg(F.ceil(F.sum("weight") / trie_shingles).alias("blocks"))
    own = crowded.join(blocks, "hub").select("hub", "part", F.explode(_every(F.col("blocks"))).alias("block"), "id")
    guests = apart.join(blocks, "hub").select("hub", F.explode(_every(F.col("parts"))).alias("part"), _dealt(F.col("blocks")).alias("block"), "id")
    again = own.union(guests).distinct().select(F.struct("hub", "part", "block").alias("place"), "id").join(paths, "id")
    # Stored, because the groups are found by reading the links several times.
    return kept(links.union(_joined(again, percent)), "shingle-all-links")


def similar_documents(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT,
    trie_shingles: int = TRIE_SHINGLES,
) -> DataFrame:
    """Per row of ``docs``: key, n_shingles (distinct shingles) and component_id.

    component_id is the smallest key reachable over links between texts whose
    shingle sets are similar, the row's own included.  A text of fewer than
    ``words`` words is one shingle; texts without words (null, empty, blank)
    have none and are linked with nothing.  Repeated rows each keep a row; a
    null key keeps its row and names no group unless the whole group has null
    keys.  Other columns are not read.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    rows = kept(_sets_of(texts, words, "n long, set long, check long"), "shingle-rows")
    classes = kept(rows.filter("n > 0").groupBy("set", "check", "n").agg(F.min("key").alias("least")), "shingle-classes")
    # In a sample of all shingles, a set with a similar one may lack company for no more than the part that may differ.
    sampled = _sampled_shingles(texts, words, 1.5 * (100 - percent) / 100)
    alone = sampled.groupBy("gram").agg(F.min("set").alias("set"), F.max("set").alias("last")).filter("set = last")
    alone = kept(alone.groupBy("set").agg(F.count(F.lit(1)).alias("alone")), "shingle-alone")
    hopeful = classes.join(alone, "set", "left").filter(100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("n"))
    wanted = texts.join(hopeful.select("least").distinct(), F.col("key").eqNullSafe(F.col("least")), "left_semi")
    sets = _sets_of(wanted, words, "n long, set long, check long, grams array<long>").filter("n > 0").dropDuplicates(["set", "check"])
    sets = kept(sets.select(F.monotonically_increasing_id().alias("id"), "n", "set", "check", "grams"), "shingle-candidates")
    paths = kept(_ordered(sets, percent), "shingle-paths")
    groups = connected_components(similar_sets(paths, percent, trie_shingles))
    named = sets.select("id", "set", "check").join(groups, F.col("id") == F.col("node")).join(classes, ["set", "check"])
    named = kept(named.select("set", "check", "component", "least"), "shingle-named")
    smallest = named.groupBy("component").agg(F.min("least").alias("first"))
    names = classes.join(named.join(smallest, "component").select("set", "check", "first"), ["set", "check"], "left")
    names = names.select("set", "check", F.coalesce("first", "least").alias("first"))
    return rows.join(names, ["set", "check"], "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("key")).alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by similarity of its five-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"))
