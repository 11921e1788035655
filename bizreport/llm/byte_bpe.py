"""Byte-level BPE: texts to token ids and back to the same bytes, by a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizreport.llm.batches import with_text_columns
from bizreport.sources import read_table

#: Split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 100_000

_BORDER = re.compile(r"\S(?=[ \n])")
_LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{%d,}" % PIECE_CHARS)


def load_encoding(ranks_path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file, without special tokens."""
    with open(ranks_path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text where no match of the split pattern can cross.

    White space only ever starts a match or fills one, so a match always ends
    between a visible character and the space or line feed after it.  Each
    piece therefore gets the ids it has within the whole text.  A stretch
    without such a border stays in one piece.
    """
    start = 0
    while len(text) - start > size:
        border = _BORDER.search(text, start + size - 1)
        if not border:
            break
        yield text[start : border.end()]
        start = border.end()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a text of any length.

    A run of white space is one match up to the last character before a word.
    Very long runs overflow the pattern engine, so they are encoded directly.
    """
    ids, start = [], 0
    for blank in _LONG_BLANK.finditer(text) if len(text) >= PIECE_CHARS else ():
        end = blank.end() - (blank.end() < len(text))
        ids += [encoding.encode_to_numpy(p, disallowed_special=()) for p in pieces(text[start : blank.start()])]
        ids.append(np.array(encoding._encode_single_piece(text[blank.start() : end]), np.uint32))
        start = end
    ids += [encoding.encode_to_numpy(p, disallowed_special=()) for p in pieces(text[start:])]
    return ids[0] if len(ids) == 1 else np.concatenate(ids)


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32), kind))


def encode_texts(docs: DataFrame, ranks_path: str, *, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add ``ids``: the token ids of each whole text.

    Null and empty texts have an empty list; bytes that are not UTF-8 count as
    U+FFFD.  Rows are independent, so repeated rows have equal ids.  A column
    already called ``ids`` is replaced.
    """

    def make():
        encoding = load_encoding(ranks_path)

        def encode(texts: list[bytes]) -> list[pa.Array]:
            return [_lists([encode_text(encoding, raw.decode("utf-8", "replace")) for raw in texts], pa.int32())]

        return encode

    return with_text_columns(docs, f"`{ids}` array<int>", make, text)


def decode_ids(rows: DataFrame, ranks_path: str, *, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``: the raw bytes that ``ids`` stand for (binary, since ids may end within a character).

    A null list gives null; an id outside the rank file fails the job.
    """
    rows = rows.drop(decoded)
    schema = StructType([*rows.schema.fields, *StructType.fromDDL(f"`{decoded}` binary").fields])
    names = [*rows.columns, decoded]

    def run(batches):
        encoding = load_encoding(ranks_path)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                lists = part.column(part.schema.get_field_index(ids))
                out = [None if x is None else encoding.decode_bytes(x.values.to_numpy().tolist()) for x in lists]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(out, pa.binary())], names=names)

    return rows.mapInArrow(run, schema)


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Per document: number of tokens, digest of its ids, digest of the bytes decoded from them."""
    ranks_path = ranks_path or default_ranks()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, ranks_path).drop("text")
    return decode_ids(encoded, ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
