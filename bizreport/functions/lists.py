"""Counts and sums inside list columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_count(name: str) -> Column:
    """Entries of a list, null ones included; 0 for a null list."""
    return F.coalesce(F.array_size(name), F.lit(0))


def list_sum(name: str, kind: str = "decimal(28,0)") -> Column:
    """Sum of the non-null entries of a list; NULL if there are none, like a sum over rows."""
    known = F.filter(name, lambda x: x.isNotNull())
    return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0).cast(kind), lambda total, x: (total + x).cast(kind)))
