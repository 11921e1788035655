"""Column builders shared by the reports.

All of them return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation (apart from ``title_case``, whose lambda is
interpreted) and never round-trip rows through Python.
"""

from bizreport.functions.dates import (
    SPANISH_MONTHS,
    day_month_spanish,
    in_month,
    in_year,
    whole_days_between,
    whole_years_between,
)
from bizreport.functions.lists import list_count, list_sum
from bizreport.functions.numbers import Mask, exact_mean, format_amount, parse_number, plain_decimal_text
from bizreport.functions.text import concat_text, email_domain, title_case

__all__ = [
    "Mask",
    "SPANISH_MONTHS",
    "concat_text",
    "day_month_spanish",
    "email_domain",
    "exact_mean",
    "format_amount",
    "in_month",
    "in_year",
    "list_count",
    "list_sum",
    "parse_number",
    "plain_decimal_text",
    "title_case",
    "whole_days_between",
    "whole_years_between",
]
