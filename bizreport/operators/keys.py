"""Gap-free sequence numbers in a stated total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizreport.sources.store import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition in the upper bits


def number_rows(
    df: DataFrame, order: Sequence[Column], name: str = "num", start: int = 1, *, partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``.

    ``order`` must be a total order over the rows (end with a unique key).
    The rows are range-partitioned and sorted on ``order`` and checkpointed,
    which fixes the partition boundaries; each row's position inside its
    partition comes from ``monotonically_increasing_id`` and the offset of
    its partition from the per-partition row counts (one small row per
    partition, broadcast back).  No global window, so no single task sees all
    rows, and the numbers do not depend on how the input was split.
    ``partitions`` sets the number of ranges (default: the session's shuffle
    partitions).
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    laid = ranged.sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = laid.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_mid"), _ROW_BITS)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    row_in_part = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.lit(start) + F.col("_offset") + row_in_part).cast("long")
    )
    return out.drop("_mid", "_part", "_offset")


def number_new(df: DataFrame, stored: DataFrame, key: str, name: str = "num", start: int = 1) -> DataFrame:
    """The distinct values of ``df.key`` that ``stored`` lacks, numbered on from its highest ``name``.

    They follow the order of ``key``.  Once the result is appended to
    ``stored``, a repeated call finds nothing new, so numbers have no gaps
    and no value gets two.
    """
    new = df.select(key).filter(F.col(key).isNotNull()).distinct().join(stored.select(key), key, "left_anti")
    highest = stored.agg(F.max(name)).first()[0]
    return number_rows(new, [F.col(key)], name, start if highest is None else highest + 1)
