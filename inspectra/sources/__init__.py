"""Readers and writers for input tables, report files, pages and exports."""

from .tables import MissingColumnsError, Tables, read_inspection_log, require_columns, table_path

__all__ = ["MissingColumnsError", "Tables", "read_inspection_log", "require_columns", "table_path"]
