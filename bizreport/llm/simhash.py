"""SimHash near-duplicates by multi-index hashing.

Fingerprints that differ in at most two bits agree on one half but for at most
one bit.  Each half has a table from its value to the fingerprints that have
it; a fingerprint looks up its own half and the halves one bit away, and the
matches are verified over all 64 bits.  A table entry that many fingerprints
share is not compared pair by pair: they meet at the whole fingerprints one bit
away instead, where never more than 65 can meet.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreport.llm.batches import by_shuffle, stored, with_text_columns
from bizreport.llm.components import connected_components
from bizreport.sources import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Links are found up to this many differing bits.
MOST_BITS = 2
ENTRY_LIMIT = 64


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: each bit is set if it is set in over half of the shingles' hashes."""
    w = text.lower().split()  # bytes: only ASCII letters change, only ASCII white space splits
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) > words else [b" ".join(w)]
    h = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(h), 4096):
        set_bits += np.unpackbits(h[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint16)
    return int(np.packbits(2 * set_bits > len(h), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, *, text: str = "text", words: int = SHINGLE_WORDS, name: str = "fingerprint") -> DataFrame:
    """Add the SimHash of each whole text as a long; no words (null, empty, blank) give 0."""

    def make():
        return lambda texts: [pa.array(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))]

    return with_text_columns(docs, f"`{name}` long", make, text)


def _half(fp: Column, table: Column) -> Column:
    return F.when(table == 0, fp.bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(F.shiftrightunsigned(fp, 32))


def near_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS, entry_limit: int = ENTRY_LIMIT) -> DataFrame:
    """Links (a, b) that join all distinct values of ``prints.fp`` within ``most_bits`` (at most 2) of each other.

    Pairs found in the tables are all returned.  Fingerprints in a table entry
    of more than ``entry_limit`` are linked to the smallest one at each meeting
    point, which joins the same groups without listing every pair.
    """
    if not 0 <= most_bits <= 2:
        raise ValueError("most_bits must be 0, 1 or 2")
    fp = F.col("fp")
    entries = prints.select("fp", F.explode(F.array(F.lit(0), F.lit(1))).alias("part")).select(
        "part", _half(fp, F.col("part")).alias("half"), "fp"
    )
    sizes = entries.groupBy("part", "half").agg(F.count(F.lit(1)).alias("n"))
    crowded = stored(sizes.filter(F.col("n") > entry_limit).select("part", "half"), "simhash-crowded")
    # Of two halves one bit apart, only the one that lacks the bit looks the other up.
    flips = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: F.getbit("half", i) == 0)
    ball = F.concat(F.array(F.col("half")), F.transform(flips, lambda i: F.col("half") + F.element_at(F.lit([1 << i for i in range(32)]), i + 1)))
    lookups = entries.select("part", F.explode(ball if most_bits else F.array("half")).alias("half"), F.col("fp").alias("other"))
    table = entries.join(crowded, ["part", "half"], "left_anti")
    distance = F.bit_count(fp.bitwiseXOR(F.col("other")))
    pairs = (
        table.join(by_shuffle(lookups), ["part", "half"])
        .filter((fp != F.col("other")) & (distance <= most_bits))
        .select(F.least("fp", "other").alias("a"), F.greatest("fp", "other").alias("b"))
    )
    rest = (
        entries.join(crowded, ["part", "half"], "left_semi").select("fp")
        .union(lookups.join(crowded, ["part", "half"], "left_semi").select("other"))
        .distinct()
    )
    return pairs.union(_meetings(rest, most_bits)).distinct()


def _meetings(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links between fingerprints that share a value at most one bit away from each."""
    bits = F.lit([0] + [1 << i for i in range(63)] + [-(1 << 63)])
    met = prints.select("fp", F.explode(F.transform(bits, lambda b: F.col("fp").bitwiseXOR(b))).alias("point"))
    groups = met.groupBy("point").agg(F.sort_array(F.collect_list("fp")).alias("fps")).filter(F.size("fps") > 1)
    a, b = F.col("fps")[0], F.col("b")
    if most_bits == 2:
        return groups.select(a.alias("a"), F.explode(F.slice("fps", 2, 65)).alias("b"))
    linked = groups.select(F.explode("fps").alias("a"), "fps").select("a", F.explode("fps").alias("b"))
    return linked.filter((F.col("a") < b) & (F.bit_count(F.col("a").bitwiseXOR(b)) <= most_bits))


def near_duplicate_groups(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """Per row of ``docs``: key, fingerprint (long) and component_id.

    component_id is the smallest key reachable over links of at most
    ``most_bits`` differing bits, the row's own included.  Texts without words
    have fingerprint 0 and are linked like any other.  Repeated rows each keep
    a row; a null key keeps its row and names no group unless the whole group
    has null keys.
    """
    prints = stored(with_fingerprints(docs.select(key, text), text=text, words=words).drop(text), "simhash")
    smallest = stored(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(key).alias("least")), "simhash-distinct")
    links = stored(near_fingerprints(smallest.select("fp"), most_bits), "simhash-links")
    parts = connected_components(links)
    grouped = smallest.join(by_shuffle(parts.select(F.col("node").alias("fp"), "component")), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    # A group's smallest key; groups of one fingerprint need no second look.
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    names = grouped.join(by_shuffle(least), "component").select(F.col("fp").alias("fingerprint"), "component_id")
    return prints.join(by_shuffle(names), "fingerprint").select(key, "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: one with the smallest key, null only if the group has no other."""
    name = "_row"
    while name in docs.columns:
        name += "_"
    # Rows can be equal in all columns; stored, each keeps the number that tells it apart.
    order = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("number"))
    rows = stored(docs.withColumn(name, order), "simhash-rows")
    groups = near_duplicate_groups(rows, key=name, text=text)
    keep = groups.filter(F.col(f"{name}.number") == F.col("component_id.number")).select(F.col(f"{name}.number").alias("kept"))
    return rows.join(by_shuffle(keep), rows[name]["number"] == keep["kept"], "left_semi").drop(name)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
