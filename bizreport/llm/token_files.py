"""Token ids of a corpus as compressed byte planes, with a chunk index.

Documents are laid out in key order.  A chunk holds the ids of some whole
documents; they are cut into blocks of fixed size, each block is transposed
into its four byte planes (all lowest bytes first, the highest last) and each
plane is compressed with zstandard.  High planes are almost constant, so they
take next to no space.

``<path>/chunks`` is a Parquet table with one row per chunk: its place, its
documents with their lengths, and its planes.  ``<path>/index`` tells, without
reading planes, where in the corpus each chunk starts and which keys it holds.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bizreport.llm.batches import slices, text_bytes
from bizreport.sources import read_table
from bizreport.sources.store import ensure_checkpoint_dir

BLOCK_IDS = 1 << 15
#: A chunk is closed once it holds so many ids; a longer document makes a longer chunk.
CHUNK_IDS = 1 << 18
LEVEL = 3


def pack_ids(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """Compressed byte planes of each block of 32-bit ids, four to a block."""
    squeeze = zstandard.ZstdCompressor(level=LEVEL).compress
    blocks = (ids[i : i + block_ids].astype("<u4") for i in range(0, len(ids), block_ids))
    return [squeeze(plane.tobytes()) for b in blocks for plane in b.view(np.uint8).reshape(-1, 4).T]


def unpack_ids(planes: list[bytes]) -> np.ndarray:
    """The ids whose planes ``pack_ids`` made."""
    expand = zstandard.ZstdDecompressor().decompress
    raw = [np.frombuffer(expand(p), np.uint8) for p in planes]
    blocks = [np.stack(raw[i : i + 4], axis=1).reshape(-1).view("<u4") for i in range(0, len(raw), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


_MARK = "\x00"
_CUT = r"\g<0>" + _MARK
_WORDS = re.compile(r"\S(?=[ \n])")
_BLANK_RUN = re.compile(r"\s[ \n]")
#: Different words whose ids a worker remembers; beyond it only those of the latest texts stay.
MEMORY_WORDS = 1_000_000


def _marked(text: str) -> str:
    """The text with a mark after each word that a space or line feed follows."""
    if _BLANK_RUN.search(text):
        return _WORDS.sub(_CUT, text)
    return text.replace(" ", _MARK + " ").replace("\n", _MARK + "\n")


class WordEncoder:
    """Encodes texts word by word and remembers the ids of each word.

    Words are cut where a visible character is followed by a space or line
    feed; no token crosses that border, so the ids are those of the whole text.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}
        vocabulary = tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes of each token: one character stands for a byte
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(c.ids, np.uint32) for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words from within texts: joined, they keep their borders, and the tokens' sizes tell them apart."""
        for i in range(0, len(words), 20_000):
            part = words[i : i + 20_000]
            ids = self._ids(["".join(part)])[0]
            lengths = pa.compute.binary_length(pa.array(part)).to_numpy()
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(lengths, dtype=np.int64)) + 1
            places = pa.array(np.concatenate([[0], 4 * ends]), pa.int32())
            own = pa.Array.from_buffers(pa.binary(), len(part), [None, places.buffers()[1], pa.py_buffer(ids)])
            self.known.update(zip(part, own.to_pylist()))

    def _recall(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        new = [w for w, ids in zip(words, found) if ids is None]
        if new:
            self._learn(new)
            found = list(map(self.known.get, words))
        if len(self.known) > MEMORY_WORDS:
            self.known = dict(zip(words, found))
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text.  A text's first and last word lack a border, so they are encoded on their own."""
        whole = {i: self._ids([t])[0] for i, t in enumerate(texts) if _MARK in t}
        cut = pa.compute.split_pattern(pa.array(["" if i in whole else _marked(t) for i, t in enumerate(texts)], pa.large_string()), _MARK)
        words = cut.values.dictionary_encode()
        codes, ends = words.indices.to_numpy().astype(np.int64), cut.offsets.to_numpy()[1:].astype(np.int64)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        more = ends - starts > 1

        edges = np.concatenate([starts, ends[more] - 1])
        edge_ids = [x.tobytes() for x in self._ids(cut.values.take(pa.array(edges)).to_pylist())]
        codes[edges] = len(words.dictionary) + np.arange(len(edges))
        used = np.zeros(len(words.dictionary) + len(edges), bool)
        used[codes] = True
        inner = words.dictionary.take(pa.array(np.flatnonzero(used[: len(words.dictionary)])))
        table = pa.array([*self._recall(inner.to_pylist()), *edge_ids], pa.large_binary())

        laid = table.take(pa.array((np.cumsum(used) - 1)[codes]))
        _, places, raw = laid.buffers()
        places = np.frombuffer(places, np.int64, len(laid) + 1) // 4
        parts = np.split(np.frombuffer(raw or b"", np.uint32, places[-1]), places[ends[:-1]])
        return [whole.get(i, part) for i, part in enumerate(parts)]


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """The encoder of a tokenizer file; a Python worker keeps it, and the words it knows, from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core to a task
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return WordEncoder(tokenizer)


def write_token_ids(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, *, key: str = "doc_id", text: str = "text",
    chunk_ids: int = CHUNK_IDS, block_ids: int = BLOCK_IDS,
) -> None:
    """Write the ids of each whole text, and ``end_id`` after it, to the new folder ``path``.

    ``tokenizer_path`` is a file of the tokenizers library; strings of special
    tokens in a text are ordinary text.  Null texts count as empty.  Rows come
    in the order of their key, null keys first; rows with equal keys all stay,
    in the order of their texts.
    """
    laid = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    laid = laid.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", "text")
    kind = laid.schema["key"].dataType
    fixed = StructType.fromDDL("shard int, chunk int, first long, n_tokens long, lengths array<long>, planes array<binary>")
    schema = StructType([*fixed.fields, StructField("keys", StructType.fromDDL(f"k array<{kind.simpleString()}>")["k"].dataType)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        shard, chunk, first = TaskContext.get().partitionId(), 0, 0
        keys: list[pa.Array] = []
        ids: list[np.ndarray] = []
        size = 0

        def packed() -> pa.RecordBatch:
            row = [shard, chunk, first, size, [len(x) for x in ids], pack_ids(np.concatenate(ids), block_ids)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.binary())]
            held = pa.concat_arrays(keys)
            arrays = [pa.array([v], t) for v, t in zip(row, types)]
            arrays.append(pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), held))
            return pa.RecordBatch.from_arrays(arrays, names=schema.names)

        for batch in slices(batches, "text", 4 << 20):
            for i, own in enumerate(encoder.encode([t.decode("utf-8", "replace") for t in text_bytes(batch.column(1))])):
                ids.append(np.append(own, np.uint32(end_id)))
                keys.append(batch.column(0).slice(i, 1))
                size += len(ids[-1])
                if size >= chunk_ids:
                    yield packed()
                    chunk, first, keys, ids, size = chunk + 1, first + size, [], [], 0
        if ids:
            yield packed()

    laid.mapInArrow(run, schema).write.parquet(f"{path}/chunks")
    chunks = docs.sparkSession.read.schema(schema).parquet(f"{path}/chunks").drop("planes")
    # One row per shard, as many as there were tasks.
    shards = chunks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    chunks.join(F.broadcast(offsets), "shard").select(
        "shard", "chunk", (F.col("offset") + F.col("first")).alias("start"), "n_tokens",
        F.col("keys")[0].alias("first_key"), F.element_at("keys", -1).alias("last_key"),
    ).write.parquet(f"{path}/index")


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files in ``path``: key, start (ids before it in the corpus) and ids.

    ``ids`` is binary, little-endian unsigned 32-bit integers, the end id included.
    """
    chunks = spark.read.parquet(f"{path}/chunks")
    offsets = spark.read.parquet(f"{path}/index").filter("chunk = 0").select("shard", F.expr("start AS offset"))
    placed = chunks.join(F.broadcast(offsets), "shard").select((F.col("offset") + F.col("first")).alias("start"), "keys", "lengths", "planes")
    schema = StructType([StructField("key", chunks.schema["keys"].dataType.elementType), *StructType.fromDDL("start long, ids binary").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, keys, lengths, planes = (batch.column(j)[i] for j in range(4))
                ends = np.cumsum(lengths.values.to_numpy())
                raw = unpack_ids(planes.as_py()).tobytes()
                starts = ends - lengths.values.to_numpy()
                ids = pa.array([raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([keys.values, pa.array(starts + start.as_py()), ids], names=schema.names)

    return placed.mapInArrow(run, schema)


def token_positions(spark: SparkSession, folder: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token ids of all documents, read them back, and tell each document's place, length and checksum."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = f"{ensure_checkpoint_dir(spark)}/token-ids-{uuid.uuid4().hex}"
    write_token_ids(read_table(spark, folder, "documents"), path, tokenizer_path, end_id)
    return read_token_ids(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
