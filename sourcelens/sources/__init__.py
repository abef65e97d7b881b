"""Readers for the CRM export."""

from sourcelens.sources.export import EXPORT_HEADER, load_table, read_export_csv_files, parse_export_bodies

__all__ = ["EXPORT_HEADER", "load_table", "parse_export_bodies", "read_export_csv_files"]
