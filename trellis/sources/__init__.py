"""Readers for the raw exports and writers for the target tables."""

from trellis.sources.tables import (
    SCHEMAS,
    read_if_exists,
    read_table,
    table_path,
    target_dir,
    target_root,
    write_table,
)

__all__ = [
    "SCHEMAS",
    "read_if_exists",
    "read_table",
    "table_path",
    "target_dir",
    "target_root",
    "write_table",
]
