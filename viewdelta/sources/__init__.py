"""Scans and sinks: tables by path, change logs and workflow documents with declared schemas."""

from viewdelta.sources.changes import change_log_schema, read_change_log
from viewdelta.sources.sinks import publish, write_new
from viewdelta.sources.tables import load_report, load_tables, read_table

__all__ = [
    "change_log_schema", "load_report", "load_tables",
    "publish", "read_change_log", "read_table", "write_new",
]
