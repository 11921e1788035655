"""Text expressions with the null and casing rules the reports rely on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of letters and digits; every other run (spaces,
# hyphens, apostrophes, dots) is kept as it is and starts a new word.
_WORD_OR_GAP = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"


def title_case(col: Column) -> Column:
    """Upper-case the first character of every letter/digit run, lower-case the rest.

    ``ana-maria o'neil`` becomes ``Ana-Maria O'Neil`` (Spark's ``initcap``
    only splits on spaces).  NULL stays NULL.
    """
    runs = F.regexp_extract_all(col, F.lit(_WORD_OR_GAP), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substr(r, F.lit(1), F.lit(1))), F.lower(F.substr(r, F.lit(2)))))
    return F.when(col.isNotNull(), F.array_join(cased, ""))


def concat_text(*parts: Column | str) -> Column:
    """Concatenate, treating NULL as empty text; an empty result is NULL.

    String arguments are literals, so ``concat_text(a, " ", b)`` joins two
    columns with a space that survives a NULL neighbour.
    """
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.nullif(F.concat_ws("", *cols), F.lit(""))


def email_domain(mail: Column, fallback: str) -> Column:
    """Text after the first ``@``; a mail without ``@`` is returned whole.

    NULL, empty text, or a mail ending in ``@`` gives ``fallback``.
    """
    tail = F.substr(mail, F.instr(mail, "@") + F.lit(1))
    return F.when((mail == "") | F.endswith(mail, F.lit("@")), F.lit(fallback)).otherwise(F.coalesce(tail, F.lit(fallback)))
