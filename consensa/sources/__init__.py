"""Readers and writers for Parquet tables, delimited files, SQL databases and published extracts."""
