"""Scans and sinks: Parquet tables, stored tables with appends, landed records and documents,
the remote feed and relational databases."""

from wattline.sources.records import parse_records, records_of
from wattline.sources.tables import StoredTable, TableSet, read_table

__all__ = ["parse_records", "records_of", "StoredTable", "TableSet", "read_table"]
