"""Readers and writers: tables, text files, count files and text reports."""

from termtally.sources.tables import TABLE_SCHEMAS, read_table, check_schema

__all__ = [
    "TABLE_SCHEMAS",
    "read_table",
    "check_schema",
]
