"""Keyed lookups with scalar-subquery semantics, and per-parent child counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_unique(
    df: DataFrame,
    table: DataFrame,
    df_key: str,
    table_key: str,
    values: Sequence[str],
    *,
    what: str = "lookup",
) -> DataFrame:
    """Left-join ``values`` of ``table`` to ``df`` where ``df_key = table_key``.

    A key with no row gives NULLs; a probed key with more than one row makes
    the query fail instead of silently duplicating ``df`` rows.  ``table`` is
    first reduced to one row per key (with its row count), so the join never
    multiplies rows and hot keys are combined map-side.
    """
    per_key = table.groupBy(F.col(table_key).alias("_lk_key")).agg(
        F.count(F.lit(1)).alias("_lk_n"), *[F.first(v).alias(f"_lk_{v}") for v in values]
    )
    joined = df.join(per_key, df[df_key] == per_key["_lk_key"], "left")
    fail = F.raise_error(F.concat(F.lit(f"more than one {what} row for key "), F.col("_lk_key").cast("string")))
    out = joined
    for v in values:
        out = out.withColumn(v, F.when(F.col("_lk_n") > F.lit(1), fail).otherwise(F.col(f"_lk_{v}")))
    return out.drop("_lk_key", "_lk_n", *[f"_lk_{v}" for v in values])


def resolve_single(table: DataFrame, match: Column, value: str, *, what: str = "label") -> Column:
    """A column holding the one ``value`` of ``table`` rows matching ``match``.

    No match gives NULL and several matches fail the query, like a scalar
    subquery.  The result is a scalar-subquery Column, so Spark evaluates the
    lookup once and never moves the probed table to Spark's driver.
    """
    hits = table.filter(match)
    one = hits.agg(
        F.when(F.count(F.lit(1)) > F.lit(1), F.raise_error(F.lit(f"more than one {what} matches")))
        .otherwise(F.first(value))
        .alias(value)
    )
    return one.scalar()


def count_children(
    parent: DataFrame,
    child: DataFrame,
    parent_key: str,
    child_key: str,
    name: str,
    *,
    counted: Column | None = None,
) -> DataFrame:
    """Add ``name``: child rows per parent key, 0 for parents with none.

    ``counted`` (optional) counts only its non-null values, like
    ``COUNT(col)``.  Children are aggregated before the join (partial
    aggregation absorbs hot keys), and children whose key names no parent
    are simply not counted.
    """
    agg = F.count(counted) if counted is not None else F.count(F.lit(1))
    per_key = child.filter(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("_cc_key")).agg(agg.alias("_cc_n"))
    joined = parent.join(per_key, parent[parent_key] == per_key["_cc_key"], "left")
    return joined.withColumn(name, F.coalesce(F.col("_cc_n"), F.lit(0)).cast("long")).drop("_cc_key", "_cc_n")
