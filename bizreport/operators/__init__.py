"""Relational building blocks the reports are composed from."""

from bizreport.operators.bands import Band, band_join, band_value, lookup_band
from bizreport.operators.keys import number_new, number_rows
from bizreport.operators.lookups import count_children, lookup_unique, resolve_single
from bizreport.operators.profile import profile_columns
from bizreport.operators.ranking import top_row_per_group

__all__ = [
    "Band",
    "band_join",
    "band_value",
    "count_children",
    "lookup_band",
    "lookup_unique",
    "number_new",
    "number_rows",
    "profile_columns",
    "resolve_single",
    "top_row_per_group",
]
