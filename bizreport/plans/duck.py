"""DuckDB expression snippets used by the reference SQL of the reports.

The reference SQL states, in a second engine, what each report returns; the
tests run it over the same Parquet tables and compare results.  These
helpers spell out the report number formats and title case in DuckDB SQL so
the statements stay readable.
"""

from __future__ import annotations

from bizreport.functions.dates import SPANISH_MONTHS


def money(x: str, digits: int, *, currency: bool = True, padded: bool = False, width: int | None = None) -> str:
    """Whole amount with ',' groups, '-' before '$', '#' over the width on overflow."""
    groups = (digits - 1) // 3
    w = width or digits + groups + (1 if currency else 0) + 1
    sign = f"CASE WHEN round({x}) < 0 THEN '-' ELSE '' END"
    body = f"{sign} || '{'$' if currency else ''}' || format('{{:,}}', CAST(abs(round({x})) AS HUGEINT))"
    if padded:
        body = f"lpad({body}, {w}, ' ')"
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN abs(round({x})) >= {10**digits} "
        f"THEN '{'#' * w}' ELSE {body} END)"
    )


def title(x: str) -> str:
    """Upper-case the first character of each letter/digit run, lower-case the rest."""
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all({x}, '([\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+)'), "
        f"lambda w: upper(w[1]) || lower(w[2:])), '') END)"
    )


def cat(*parts: str) -> str:
    """Concatenation with NULL as empty text (empty result is NULL)."""
    return "nullif(concat(" + ", ".join(parts) + "), '')"


def month_name(d: str) -> str:
    whens = " ".join(f"WHEN {i} THEN '{n}'" for i, n in enumerate(SPANISH_MONTHS, 1))
    return f"(CASE month({d}) {whens} END)"
