"""Typed readers for the raw Parquet tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizreport.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A raw file's column types differ from the declared ones."""


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, failing on any type mismatch.

    The schema comes from the Parquet footers (metadata only).  Every declared
    column must exist with exactly the declared type, in each file of a
    folder.  The checked relation is returned projected to the declared
    columns, so the files are listed once and column pruning and filter
    pushdown still reach them.
    """
    raw = spark.read.parquet(path)
    found = {f.name.lower(): f.dataType for f in raw.schema.fields}
    bad = []
    for field in schema.fields:
        got = found.get(field.name.lower())
        if got != field.dataType:
            bad.append(f"{field.name}: declared {field.dataType.simpleString()}, found {got.simpleString() if got else 'missing'}")
    if bad:
        raise SchemaMismatch(f"{path}: " + "; ".join(bad))
    files = raw.inputFiles()
    if len(files) > 1:
        odd = _differing_files(spark, files, [f.name for f in schema.fields])
        if odd:
            raise SchemaMismatch("; ".join(odd))
    return raw.select(*[F.col(f"`{f.name}`") for f in schema.fields])


def _differing_files(spark: SparkSession, files: list[str], columns: list[str]) -> list[str]:
    """Some of the ``files`` whose declared columns are not those of most files; footers are read on the executors."""

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = []
            for file in batch.column(0).to_pylist():
                system, place = fs.FileSystem.from_uri(unquote(file))
                found = {f.name.lower(): str(f.type) for f in pq.read_schema(place, filesystem=system)}
                kinds.append(", ".join(f"{c} {found.get(c.lower(), 'missing')}" for c in columns))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kinds, pa.string())], names=["file", "kinds"])

    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 1000))
    groups = listed.mapInArrow(footers, "file string, kinds string").groupBy("kinds").agg(F.count(F.lit(1)).alias("n"), F.min("file").alias("file"))
    try:
        _, *others = groups.orderBy(F.contains("kinds", F.lit(" missing")), F.desc("n")).limit(5).collect()
    except PythonException as error:
        if not re.search("Unrecognized filesystem|libhdfs|libjvm", str(error)):
            raise
        # Only Spark can open this store: let it merge all footers, which fails on types that differ.
        spark.read.option("mergeSchema", "true").parquet(*files)
        return []
    return [f"{g.file} has {g.kinds}" for g in others]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``{folder}/{name}.parquet``).

    Tables with a declared schema are read with it and type-checked; others
    are read as stored.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if name in SCHEMAS:
        return read_declared(spark, path, SCHEMAS[name])
    return spark.read.parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str, *, files_per_batch: int = 1000) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream of files, at most ``files_per_batch`` at a time.

    The files present now are type-checked like those of ``read_table``; later
    ones are read with the same columns.
    """
    schema = read_table(spark, folder, name).schema
    # As a pattern, because a stream takes a plain path for a folder, and the table may be one file.
    place = f"{folder.rstrip('/')}/{name}.parque[t]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(place)
