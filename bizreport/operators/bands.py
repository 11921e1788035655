"""Band tables: value ranges mapped to a label, rate or fine.

A short list of bands is a parameter: a lookup in it is a column expression
and a join with it compares each row with every band.  A band table can be of
any length.  Its bands are cut into blocks whose length is a power of two and
which start at a multiple of it; a number lies in one block of each length, so
Spark finds its bands by equality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType


@dataclass(frozen=True)
class Band:
    low: int
    high: int
    value: object


def _check(bands: Sequence[Band]) -> None:
    if not bands:
        raise ValueError("at least one band is required")


def band_value(x: Column, bands: Sequence[Band], *, closed_high: bool = False, what: str = "band") -> Column:
    """The value of the single band holding ``x``; NULL when none does.

    Bands are half-open ``[low, high)`` unless ``closed_high``.  When ``x``
    lies in two bands the query fails with an error naming the value, the
    way a scalar subquery that returns two rows fails.
    """
    _check(bands)
    hits = [(x >= F.lit(b.low)) & ((x <= F.lit(b.high)) if closed_high else (x < F.lit(b.high))) for b in bands]
    n = sum((F.when(h, F.lit(1)).otherwise(F.lit(0)) for h in hits), F.lit(0))
    value = F.coalesce(*[F.when(h, F.lit(b.value)) for h, b in zip(hits, bands)])
    fail = F.raise_error(F.concat(F.lit(f"more than one {what} matches "), x.cast("string")))
    return F.when(n > F.lit(1), fail).otherwise(value)


def band_join(
    spark: SparkSession,
    df: DataFrame,
    x: Column,
    bands: Sequence[Band] | DataFrame,
    value_name: str,
    value_type: DataType,
) -> DataFrame:
    """Inner range join of ``x`` to closed bands ``[low, high]``.

    Rows outside every band drop; a row inside two overlapping bands comes
    out twice.  ``bands`` is a list or a table with columns ``low``, ``high``
    (whole numbers) and ``value``.
    """
    if isinstance(bands, DataFrame):
        found = _in_blocks(df.withColumn("_x", x), bands.withColumn("_value", F.col("value").cast(value_type)), closed_high=True)
        return found.select(*df.columns, F.col("_value").alias(value_name))
    _check(bands)
    schema = StructType([
        StructField("_band_low", LongType(), False),
        StructField("_band_high", LongType(), False),
        StructField(value_name, value_type, True),
    ])
    rows = [(int(b.low), int(b.high), Decimal(str(b.value)) if isinstance(b.value, float) else b.value) for b in bands]
    table = spark.createDataFrame(rows, schema)
    return _range_join(df, x, table)


def _range_join(df: DataFrame, x: Column, table: DataFrame) -> DataFrame:
    joined = df.join(table, (x >= F.col("_band_low")) & (x <= F.col("_band_high")), "inner")
    return joined.drop("_band_low", "_band_high")


# Borders beyond this count as open.
_FAR = 1 << 62
# What a band takes at each length 2^k, with its borders as the half-open [_from, _to): at most one block at each end.
_BLOCKS = """
  filter(flatten(transform(sequence(0, 61), k -> transform(
    array(struct(-shiftright(-_from, k) AS first, shiftright(_to, k) AS end)),
    b -> named_struct('k', k, 'ends', filter(array(if(b.first % 2 != 0, b.first, NULL), if(b.end % 2 != 0, b.end - 1, NULL)),
      n -> n IS NOT NULL AND b.first < b.end))))), b -> size(b.ends) > 0)
"""


def _in_blocks(df: DataFrame, bands: DataFrame, *, closed_high: bool) -> DataFrame:
    """Inner join of ``df`` to the bands that hold its number ``_x``."""
    border = lambda name: F.least(F.greatest(F.col(name).cast("decimal(38,0)"), F.lit(-_FAR)), F.lit(_FAR - 1)).cast("long")
    past = F.lit(1 if closed_high else 0)
    known = bands.filter(F.col("low").isNotNull() & F.col("high").isNotNull())
    cut = known.select("_value", F.col("low").alias("_low"), F.col("high").alias("_high"), border("low").alias("_from"), (border("high") + past).alias("_to"))
    blocks = cut.select("_value", "_low", "_high", F.explode(F.expr(_BLOCKS)).alias("_b")).select(
        "_value", "_low", "_high", F.col("_b.k").alias("_k"), F.explode("_b.ends").alias("_block")
    )
    lengths = blocks.agg(F.collect_set("_k")).scalar()
    whole = F.least(F.greatest(F.floor("_x").cast("decimal(38,0)"), F.lit(-_FAR)), F.lit(_FAR - 1)).cast("long")
    placed = df.withColumn("_whole", whole).withColumn("_k", F.explode(lengths)).withColumn("_block", F.expr("shiftright(_whole, _k)"))
    x = F.col("_x")
    inside = (x >= F.col("_low")) & ((x <= F.col("_high")) if closed_high else (x < F.col("_high")))
    return placed.join(blocks, ["_k", "_block"]).filter(inside).drop("_k", "_block", "_whole", "_low", "_high")


def lookup_band(df: DataFrame, x: Column, bands: DataFrame, name: str, *, what: str = "band") -> DataFrame:
    """Add ``name``: the value of the one half-open band ``[low, high)`` of a table that holds ``x``; NULL when none does.

    Each distinct number is looked up once, so a frequent one costs no more
    than a rare one.  A number in two bands fails the query.
    """
    keyed = df.withColumn("_x", x)
    found = _in_blocks(keyed.select("_x").filter("_x IS NOT NULL").distinct(), bands.withColumn("_value", F.col("value")), closed_high=False)
    fail = F.raise_error(F.concat(F.lit(f"more than one {what} matches "), F.first("_x").cast("string")))
    one = found.groupBy("_x").agg(F.when(F.count(F.lit(1)) > 1, fail).otherwise(F.first("_value")).alias(name))
    return keyed.drop(name).join(one, "_x", "left").drop("_x")
