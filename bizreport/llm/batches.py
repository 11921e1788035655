"""Helpers shared by the corpus operators: text batches and stored intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizreport.sources.store import ensure_checkpoint_dir

SLICE_BYTES = 8 << 20


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``column``; a longer text has a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        col = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
        part = np.cumsum(pa.compute.binary_length(col).fill_null(0).to_numpy(zero_copy_only=False)) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def with_text_columns(
    docs: DataFrame, added: str, make: Callable[[], Callable[[list[bytes]], list[pa.Array]]], text: str = "text"
) -> DataFrame:
    """``docs`` with the columns ``added`` (a DDL list), computed from the bytes of ``text``.

    ``make`` runs once in each task and returns the function from a list of
    texts to one Arrow array per added column.  A column of ``docs`` that has
    the name of an added one is replaced.
    """
    fields = StructType.fromDDL(added)
    kept = docs.drop(*[n for n in fields.names if n.lower() != text.lower()])
    names = [*kept.columns, *fields.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in slices(batches, text):
            arrays = compute(text_bytes(batch.column(batch.schema.get_field_index(text))))
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=names)

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *fields.fields]))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder beside the session's checkpoints and read it back.

    This cuts the lineage: the rows lie in shared storage, so a lost executor
    costs no earlier stage.  The folder belongs to the checkpoint folder and
    goes with it.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_shuffle(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that both tables are shuffled for.

    Spark broadcasts a table whose files are small.  Keys and hashes take many
    times that room in the driver's memory, the more so once lists are exploded,
    so tables that grow with the corpus are joined this way at every size.
    """
    return df.hint("merge")


def set_aside(docs: DataFrame, names: list[str]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with its columns called like one of ``names`` renamed, and the columns that give them back as they were."""
    own = {c: f"_own_{c}" for c in docs.columns if c.lower() in names}
    return docs.withColumnsRenamed(own), [F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns]


def filtered(docs: DataFrame, find: Callable[[DataFrame], DataFrame], condition: Column, names: list[str]) -> DataFrame:
    """The rows of ``docs`` that meet a condition on columns ``names`` that ``find`` adds.

    The result has the columns of ``docs``, also those called like an added one.
    """
    renamed, columns = set_aside(docs, names)
    return find(renamed).filter(condition).select(*columns)
