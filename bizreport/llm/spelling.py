"""Spelling variants: words one letter apart, and the usual form of each.

The letters fall into groups, and a word's shape is how many letters of each
group it has.  One inserted, deleted or replaced letter changes a shape by at
most one surplus and one deficit.  Shapes are stored in a trie, one group per
level, with the words of a shape at its leaf.  A search goes down the trie and
may spend one surplus and one deficit on the way; the words that it reaches are
compared letter by letter.

The upper levels of the trie deal the words out to tasks, as many levels as it
takes for each task to hold few words.  A word is also sent to the places that
it can reach by spending its budget on these levels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreport.llm.batches import slices, stored, text_bytes

WORD = re.compile("[a-zÀ-ÿ]+")
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A word's form is at least so many times as frequent.
FORM_RATIO = 2
GROUPS = 16
#: Words that the part of the trie in one place holds.
PLACE_WORDS = 8192

_COUNTED = 200_000


def letter_runs(text: bytes) -> list[str]:
    """Maximal runs of Latin letters, with A-Z in lower case."""
    return WORD.findall(text.lower().decode("utf-8", "replace"))  # bytes: only ASCII letters change


def count_words(docs: DataFrame, *, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): the words of all texts that are long and frequent enough; null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        table = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
        for batch in slices(batches, "text"):
            for t in text_bytes(batch.column(0)):
                counts.update(letter_runs(t))
            if len(counts) > _COUNTED:
                yield table()
                counts.clear()
        yield table()

    found = docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(run, "word string, n long").filter(F.length("word") >= least_letters)
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def shape(word: str) -> bytes:
    """How many letters of each group a word has."""
    counts = [0] * GROUPS
    for c in word:
        counts[ord(c) % GROUPS] += 1
    return bytes(min(n, 255) for n in counts)


def reachable(counts: bytes) -> Iterator[bytes]:
    """The counts themselves and all that one surplus, one deficit or both make of them."""
    yield counts
    changed = lambda c, i, by: c[:i] + bytes([c[i] + by]) + c[i + 1 :]
    for i, n in enumerate(counts):
        if n < 255:
            more = changed(counts, i, 1)
            yield more
            yield from (changed(more, j, -1) for j, m in enumerate(counts) if m and j != i)
        if n:
            yield changed(counts, i, -1)


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) == len(a) + 1 and a[i:] == b[i + 1 :] or len(a) == len(b) > i and a[i + 1 :] == b[i + 1 :]


class ShapeTrie:
    """Words by their shapes from group ``first`` on."""

    def __init__(self, first: int):
        self.first, self.root = first, {}

    def add(self, word: str, n: int, counts: bytes) -> None:
        node = self.root
        for c in counts[self.first :]:
            node = node.setdefault(c, {})
        node[word] = n

    def near(self, word: str, counts: bytes, surplus: int, deficit: int) -> Iterator[tuple[str, int]]:
        """Words one letter away, with their counts, for a budget of one surplus and one deficit less what is spent."""
        half = (len(word) - 1) // 2  # one changed letter leaves the first or the last half as it is
        head, tail = word[:half], word[len(word) - half :]
        ahead = [(self.root, self.first, surplus, deficit)]
        while ahead:
            node, level, more, fewer = ahead.pop()
            if level == GROUPS:
                for other, n in node.items():
                    if (other.startswith(head) or other.endswith(tail)) and one_letter_apart(word, other):
                        yield other, n
                continue
            c = counts[level]
            if c in node:
                ahead.append((node[c], level + 1, more, fewer))
            if more and c + 1 in node:
                ahead.append((node[c + 1], level + 1, 0, fewer))
            if fewer and c - 1 in node:
                ahead.append((node[c - 1], level + 1, more, 0))


def _shaped(words: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(shape, batch.column(0).to_pylist()), pa.binary())], names=["word", "n", "shape"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, shape binary")


def near_words(words: DataFrame, *, place_words: int = PLACE_WORDS) -> DataFrame:
    """(word, near, near_n): all pairs of ``words(word, n)`` one letter apart, both ways round."""
    shaped = stored(_shaped(words), "word-shapes")
    levels = 0
    largest = lambda: shaped.groupBy(F.substring("shape", 1, levels)).count().agg(F.max("count")).first()[0] or 0
    while levels < GROUPS and largest() > place_words:
        levels += 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n, counts in zip(*(c.to_pylist() for c in batch.columns)):
                own = counts[:levels]
                # Of two places only the one that comes first sends its words to the other.
                rows += [(place, place != own, word, n, counts) for place in reachable(own) if place >= own]
            for a in range(0, len(rows), 50_000):
                arrays = [pa.array(c, t) for c, t in zip(zip(*rows[a : a + 50_000]), (pa.binary(), pa.bool_(), pa.string(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(arrays, names=["place", "guest", "word", "n", "shape"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        pairs: list[tuple[str, str, int]] = []
        table = lambda: pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64()))], names=["word", "near", "near_n"])
        for place, members in groupby(rows, itemgetter(0)):
            trie = ShapeTrie(levels)
            for _, _, word, n, counts in members:  # those of the place come first, each after the ones it is compared with
                spent = [x - y for x, y in zip(place, counts)]
                for other, m in trie.near(word, counts, 1 not in spent, -1 not in spent):
                    pairs += [(word, other, m), (other, word, n)]
                if counts[:levels] == place:
                    trie.add(word, n, counts)
            if len(pairs) > 50_000:
                yield table()
                pairs = []
        yield table()

    dealt = shaped.mapInArrow(send, "place binary, guest boolean, word string, n long, shape binary")
    return dealt.repartition("place").sortWithinPartitions("place", "guest").mapInArrow(meet, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of ``forms(word, form)`` that starts at each word ends."""
    ahead = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), "word-roots")
    while not ahead.filter("open").isEmpty():
        # Each step doubles the length of the chain that has been followed.
        following = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = stored(ahead.join(following, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("open")), "word-roots")
    return ahead.drop("open")


def spelling_variants(words: DataFrame, *, form_ratio: int = FORM_RATIO, place_words: int = PLACE_WORDS) -> DataFrame:
    """Per row of ``words(word, n)`` with distinct words: word, n, n_near, form, form_n and root.

    n_near counts the words one letter away.  The most frequent of them, or of
    equally frequent ones the first in code-point order, is the word's form if
    it is at least ``form_ratio`` times as frequent; else form and form_n are
    null.  root is where the forms lead from word to word, the word itself if
    it has no form.
    """
    words = stored(words.select("word", "n"), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words, place_words=place_words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= form_ratio * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")
        ),
        "word-forms",
    )
    return found.join(_roots(found.filter("form IS NOT NULL")), "word", "left").withColumn("root", F.coalesce("root", "word"))
