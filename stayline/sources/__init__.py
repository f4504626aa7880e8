"""Readers and writers for Parquet tables, CSV exports, CSV reports and incremental batch tables."""
