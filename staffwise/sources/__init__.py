"""Readers for the raw tables and writers for catalog tables."""

from staffwise.sources.catalog import append_rows, ensure_database, replace_table
from staffwise.sources.tables import Tables, load_tables, read_events, read_table

__all__ = [
    "Tables",
    "append_rows",
    "ensure_database",
    "load_tables",
    "read_events",
    "read_table",
    "replace_table",
]
