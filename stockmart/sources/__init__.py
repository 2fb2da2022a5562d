"""Readers and writers: raw Parquet folders, CSV landing folders, JDBC, sinks."""

from stockmart.sources.csv import csv_scan, ingest_directory, list_csv_files
from stockmart.sources.jdbc import jdbc_scan, jdbc_write
from stockmart.sources.raw import RAW_TABLES, read_raw
from stockmart.sources.sinks import append_table, overwrite_table, read_table

__all__ = [
    "RAW_TABLES",
    "append_table",
    "csv_scan",
    "ingest_directory",
    "jdbc_scan",
    "jdbc_write",
    "list_csv_files",
    "overwrite_table",
    "read_raw",
    "read_table",
]
