"""Column profile of a whole table: rows, nulls, distinct values, extremes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType


def _as_text(c: Column, dtype) -> Column:
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        # A cast prints the stored time; date_format would move it through the session's time zone.
        text = c.cast("string")
        return F.when(F.contains(text, F.lit(".")), F.rpad(text, 26, "0")).otherwise(text)
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def _as_whole(c: Column, dtype) -> Column | None:
    """A different whole number for each different value; None for types that have no such number."""
    if isinstance(dtype, IntegralType):
        return c.cast("long")
    if isinstance(dtype, DateType):
        return F.unix_date(c).cast("long")
    if isinstance(dtype, TimestampNTZType):  # by its parts, so that no time zone comes in
        seconds = F.hour(c) * 3600 + F.minute(c) * 60
        return F.unix_date(c.cast("date")).cast("long") * 86_400_000_000 + ((seconds + F.extract(F.lit("SECOND"), c)) * 1_000_000).cast("long")
    return None


def _distinct_counts(df: DataFrame, numbers: dict[int, Column]) -> DataFrame:
    """(column, n): distinct numbers in each column, from one pass.

    The numbers of a column are kept as bits of 64-bit words.  Neighbouring
    IDs share a word, so tasks send few words for columns of dense IDs, and
    words from different tasks are merged by OR.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("column"), n.alias("x")) for i, n in numbers.items()])
    bit = F.expr("shiftleft(1L, CAST(x & 63 AS INT))")
    words = df.select(F.inline(pairs)).filter("x IS NOT NULL").groupBy("column", F.expr("shiftright(x, 6)").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("column").agg(F.sum(F.bit_count("bits")).alias("n"))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: columna, n_filas, n_nulos, n_distintos, minimo, maximo.

    Every row is read (no sampling).  Counts and extremes come from one
    aggregation, and the distinct values of all whole-number, date and
    zoneless timestamp columns from another; each column of another type
    takes a scan of its own.  The extremes are computed on the typed values
    and only then printed, so numbers and timestamps compare by value, not as
    text.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [
            F.count(c).alias(f"_nn{i}"),
            F.min(c).alias(f"_min{i}"),
            F.max(c).alias(f"_max{i}"),
        ]
    one = df.agg(*aggs)
    numbers = {i: n for i, f in enumerate(fields) if (n := _as_whole(F.col(f"`{f.name}`"), f.dataType)) is not None}
    counted = F.lit(None).cast("map<int,bigint>")
    if numbers:
        counted = _distinct_counts(df, numbers).agg(F.map_from_entries(F.collect_list(F.struct("column", "n")))).scalar()
    one = one.withColumn("_distinct", counted)
    rows = [
        F.struct(
            F.lit(f.name).alias("columna"),
            F.col("_rows").alias("n_filas"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("n_nulos"),
            (
                F.coalesce(F.try_element_at("_distinct", F.lit(i)), F.lit(0)) if i in numbers
                else df.agg(F.count_distinct(F.col(f"`{f.name}`"))).scalar()
            ).alias("n_distintos"),
            _as_text(F.col(f"_min{i}"), f.dataType).alias("minimo"),
            _as_text(F.col(f"_max{i}"), f.dataType).alias("maximo"),
        )
        for i, f in enumerate(fields)
    ]
    return one.select(F.inline(F.array(*rows)))
