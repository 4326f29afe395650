"""Readers: parquet tables by name, header CSV files, and raw CRM extract lines."""

from tablesmith.sources.csv import NA_TOKENS, csv_scan
from tablesmith.sources.tables import (
    ACCOUNT_COLUMNS,
    ACCOUNT_SCHEMA,
    read_table,
    table_path,
)

__all__ = ["ACCOUNT_COLUMNS", "ACCOUNT_SCHEMA", "NA_TOKENS", "csv_scan", "read_table", "table_path"]
