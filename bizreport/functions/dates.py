"""Date expressions: Spanish labels, calendar periods and elapsed time.

Period filters are emitted as half-open ranges on the raw column so that
Parquet min/max statistics and clustered layouts can skip files; a filter on
``year(d)`` would push down nothing but ``IS NOT NULL``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

# Spanish month names, January to December, as printed in reports.
SPANISH_MONTHS = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]


def day_month_spanish(d: Column) -> Column:
    """``05 de Marzo     ``: two-digit day, ``de``, month name padded to 10."""
    names = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    month = F.rpad(F.element_at(names, F.month(d)), 10, " ")
    return F.concat(F.date_format(d, "dd"), F.lit(" de "), month)


def _bound(day: dt.date, dtype: DataType | None) -> Column:
    if isinstance(dtype, TimestampNTZType):
        return F.lit(day.isoformat() + " 00:00:00").cast("timestamp_ntz")
    if isinstance(dtype, TimestampType):
        return F.lit(day.isoformat() + " 00:00:00").cast("timestamp")
    return F.lit(day)


def in_year(col: Column, year: int, dtype: DataType | None = None) -> Column:
    """``col`` falls in calendar ``year``; pass ``dtype`` for timestamp columns."""
    return (col >= _bound(dt.date(year, 1, 1), dtype)) & (col < _bound(dt.date(year + 1, 1, 1), dtype))


def in_month(col: Column, year: int, month: int, dtype: DataType | None = None) -> Column:
    """``col`` falls in ``month`` of ``year``."""
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return (col >= _bound(start, dtype)) & (col < _bound(end, dtype))


def whole_years_between(later: Column, earlier: Column) -> Column:
    """Completed years (age, tenure): months between, over 12, truncated."""
    return (F.months_between(later, earlier, False) / F.lit(12)).cast("long")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days elapsed, truncated: 23:00 to 01:00 the next day is 0, in any session time zone."""
    return F.extract(F.lit("DAY"), end - start).cast("long")
