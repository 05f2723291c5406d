"""Readers for the warehouse sources and the operational tables."""

from lakeline.sources.schemas import TABLE_SCHEMAS
from lakeline.sources.tables import catalog_root, path_exists, read_table, table_path
from lakeline.sources.tpch import DEFAULT_SOURCE_TABLES, SOURCE_COLUMNS, source_scan, source_scans

__all__ = [
    "TABLE_SCHEMAS", "catalog_root", "path_exists", "read_table", "table_path",
    "DEFAULT_SOURCE_TABLES", "SOURCE_COLUMNS", "source_scan", "source_scans",
]
