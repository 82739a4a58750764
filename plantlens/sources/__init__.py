"""Readers of the lab tables, the sheet-header normalizer and result sinks."""

from plantlens.sources.tables import read_table, load_bounds, load_splits, SCHEMAS
from plantlens.sources.sheets import latest_loads, normalize_headers, layout_check, ingest_lab_sheets
from plantlens.sources.sinks import write_table, write_json_lines, write_csv, workspace_path

__all__ = [
    "read_table", "load_bounds", "load_splits", "SCHEMAS", "latest_loads", "normalize_headers",
    "layout_check", "write_table", "write_json_lines", "write_csv",
    "workspace_path",
]
