"""Readers, writers and keyed tables."""

from taxitrace.sources.keyed import KeyedTable
from taxitrace.sources.small import broadcast_if_small
from taxitrace.sources.tables import (
    Table,
    read_lookup,
    read_messages,
    read_named,
    read_points,
    read_table,
    scan_points,
    table_path,
)
from taxitrace.sources.workspace import new_run_dir, shared_dir, sub

__all__ = [
    "KeyedTable",
    "Table",
    "broadcast_if_small",
    "new_run_dir",
    "read_lookup",
    "read_messages",
    "read_named",
    "read_points",
    "read_table",
    "scan_points",
    "shared_dir",
    "sub",
    "table_path",
]
