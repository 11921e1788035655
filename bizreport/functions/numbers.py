"""Exact decimal helpers and report number formats.

Spark's ``to_char`` differs from the report formats in several ways (zero,
signs, overflow), and ``format_number`` rounds halves to even, so amounts are
rounded half away from zero with ``round`` on decimals first and then laid out
here with plain string functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Mask:
    """A numeric display format.

    ``digits``    integer digits the format is laid out for.
    ``bounded``   more digits print ``#``; otherwise they widen the text.
    ``decimals``  digits after the decimal mark.
    ``grouped``   thousands groups every three integer digits.
    ``currency``  a ``$`` after the sign.
    ``padded``    right-align in the full width (otherwise trimmed).
    ``int_zero``  print ``0`` before the mark when the amount is below 1;
                  decimal formats without it print ``.50``.
    """

    digits: int
    decimals: int = 0
    grouped: bool = True
    currency: bool = False
    padded: bool = False
    int_zero: bool = True
    bounded: bool = True

    @property
    def width(self) -> int:
        """Characters of the format, plus one for the sign."""
        n = self.digits
        if self.grouped:
            n += (self.digits - 1) // 3
        if self.decimals:
            n += 1 + self.decimals
        if self.currency:
            n += 1
        return n + 1


# Formats used by the reports, named by what they print.
MONEY_8 = Mask(8, currency=True)          # $99,999,990
MONEY = Mask(9, currency=True, bounded=False)  # $1,234, of any size
MONEY_7 = Mask(7, currency=True)          # $9,999,990
GROUPED_7 = Mask(7)                       # 9,999,999
GROUPED = Mask(9, bounded=False)          # 1,234, of any size
GROUPED_9 = Mask(9)                       # 999,999,999
GROUPED_6 = Mask(6)                       # 999,990
GROUPED_11 = Mask(11)                     # 99,999,999,999
RUT_PADDED = Mask(8, padded=True, bounded=False)  # right-aligned national ID number
USD_2 = Mask(2, decimals=2, grouped=False, int_zero=False)


def format_amount(
    value: Column,
    mask: Mask,
    *,
    suffix: str = "",
    group_mark: str = ",",
    decimal_mark: str = ".",
) -> Column:
    """Format ``value`` under ``mask``; NULL stays NULL.

    The amount is rounded half away from zero to ``mask.decimals``.  A
    negative amount prints ``-`` before the ``$``.  Too many integer digits for
    a bounded mask print ``#`` over the whole width.  ``suffix`` is appended in every case
    except NULL.
    """
    r = F.round(value, mask.decimals)
    mag = F.abs(r)
    digits = F.format_number(mag, mask.decimals)
    if not mask.grouped:
        digits = F.replace(digits, F.lit(","), F.lit(""))
    if mask.decimals and not mask.int_zero:
        digits = F.when(mag < F.lit(1), F.substr(digits, F.lit(2))).otherwise(digits)
    body = F.concat(F.when(r < F.lit(0), F.lit("-")).otherwise(F.lit("")), F.lit("$" if mask.currency else ""), digits)
    if (group_mark, decimal_mark) != (",", "."):
        body = F.translate(body, ",.", group_mark + decimal_mark)
    if mask.padded:
        body = F.when(F.length(body) < mask.width, F.lpad(body, mask.width, " ")).otherwise(body)
    text = F.when(mag >= F.lit(10**mask.digits), F.lit("#" * mask.width)).otherwise(body) if mask.bounded else body
    if suffix:
        text = F.concat(text, F.lit(suffix))
    return F.when(r.isNotNull(), text)


def exact_mean(col: Column) -> Column:
    """Mean of a decimal column carried at 10 places before any rounding.

    ``avg`` on ``decimal(18,0)`` keeps only four extra places, so a later
    ``round`` would round twice; widening first keeps the mean exact enough
    for half-away-from-zero rounding to whole units.
    """
    return F.avg(col.cast("decimal(28,10)"))


def plain_decimal_text(col: Column) -> Column:
    """A decimal as text in its shortest form: ``5.00`` -> ``5``, ``2.50`` -> ``2.5``."""
    s = col.cast("string")
    trimmed = F.regexp_replace(s, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")


def parse_number(text: Column) -> Column:
    """Text to ``decimal(38,10)``; text that is not a number fails the query.

    The failure does not depend on the session's ANSI setting.  NULL stays
    NULL.
    """
    parsed = text.try_cast("decimal(38,10)")
    bad = F.raise_error(F.concat(F.lit("not a number: "), text))
    return F.when(text.isNotNull() & parsed.isNull(), bad).otherwise(parsed)
