"""Readers for the metering tables and for monthly CSV export files."""

from featurecast.sources.tables import read_table, stream_table
from featurecast.sources.exports import parse_month_lines, read_export_files

__all__ = ["read_table", "stream_table", "parse_month_lines", "read_export_files"]
