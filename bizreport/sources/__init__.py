"""Declared schemas, typed readers and the table store."""

from bizreport.sources.readers import read_declared, read_table, stream_table
from bizreport.sources.schemas import SCHEMAS
from bizreport.sources.store import TableStore, default_root

__all__ = ["SCHEMAS", "TableStore", "default_root", "read_declared", "read_table", "stream_table"]
